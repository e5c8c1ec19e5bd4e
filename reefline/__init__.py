"""reefline: Spark jobs for coral-bleaching classification data.

The package cleans and labels ocean sensor readings, lists and decodes coral
photos, builds leak-free stratified Train/Val splits that pair each photo with a
reading of the same class, prepares model inputs, trains and evaluates a
class-weighted classifier, ranks features, and scores requests in batch or as a
stream.  Everything is a DataFrame -> DataFrame function that runs on Spark.

Subpackages:

- ``functions``: Column -> Column expressions (cleaning, hashing, scores).
- ``sources``: table readers with declared schemas, dataset and bundle IO.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs; each takes ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
