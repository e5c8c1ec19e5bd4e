"""Jobs that turn a web-scale text corpus into training data for language models.

Each module is one operator on DataFrames plus the query that applies it to a
folder of Parquet tables: main-text extraction, toxicity scoring, exact vector
search, token counting, secret scanning, chat formatting, source mixing, exact
and near deduplication, and sequence packing.  Nothing outside this package
depends on it.
"""
