"""Column -> Column expressions: cleaning, hashing, dates and scores."""
