"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the one before
kept, and returns documents with the same columns; the last returns packed pieces.  The
result of a stage is written as Parquet and read again, so a lost executor costs a stage
at most, and a stage can be rerun or replaced on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm import exact_duplicates, near_duplicates, packing, source_mixing, toxicity
from reefline.llm.membership import may_be_in
from reefline.session import materialize, new_run_dir

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents with a toxicity score below the threshold."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_score(model, docs["text"]) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of those with equal texts.

    Only rows whose id may be a copy's are moved; all others stay where they are read.
    """
    found = materialize(exact_duplicates.exact_duplicates(docs).select("doc_id", "digest", "kept"))
    kept = found.filter("kept").select(F.col("doc_id").alias("__kept_id"), F.col("digest").alias("__kept_digest"))
    unsure = may_be_in(found.filter("NOT kept").select("doc_id"), "doc_id")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    keyed = docs.filter(unsure).withColumn("__digest", F.unhex(F.sha2(text, 256)))
    same = (F.col("__digest") == F.col("__kept_digest")) & F.col("doc_id").eqNullSafe(F.col("__kept_id"))
    stay = keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__digest"]).select(*docs.columns)
    return docs.filter(~unsure).unionByName(stay)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its 5-word shingles.

    As for copies, only rows that may have to go are moved.
    """
    dropped = materialize(near_duplicates.near_duplicates(docs, width=5).filter("NOT kept").select("doc_id").distinct())
    unsure = may_be_in(dropped, "doc_id")
    return docs.filter(~unsure).unionByName(docs.filter(unsure).join(dropped, "doc_id", "left_anti").select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as its source's share of the mix asks for."""
    return source_mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
