"""Sources for data kept as plain files: a photo folder tree and a readings CSV.

``read_image_tree`` turns class folders of photo files into the photo table
(one row per file, with its bytes), and ``read_readings_csv`` turns a CSV of
survey readings into the raw readings table, so that every job of the package
can start from files as well as from Parquet tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators.images import CHUNK_ROWS, CLASS_FOLDERS, decode_images, list_images, spread_for_python
from reefline.session import ensure_workers_import


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Column names of the survey's readings CSV and the raw-table column each feeds.
READINGS_CSV_COLUMNS: Mapping[str, str] = {
    "Date": "obs_date",
    "SST (°C)": "sst_c",
    "pH Level": "ph",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Marine Heatwave": "marine_heatwave",
    "Bleaching Severity": "bleaching_severity",
}


_LISTED = "folder string, path string, file_name string, modified_at timestamp, length long"


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files directly inside each ``folder`` at ``location``."""
    from pyarrow import fs

    for batch in batches:
        for folder, location in zip(*(column.to_pylist() for column in batch.columns)):
            store, path = fs.FileSystem.from_uri(location)
            files = [f for f in store.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File]
            base = location.rstrip("/")
            for start in range(0, len(files), 10_000):
                part = files[start:start + 10_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([folder] * len(part)), pa.array([f"{base}/{f.base_name}" for f in part]),
                    pa.array([f.base_name for f in part]), pa.array([f.mtime for f in part], pa.timestamp("us", "UTC")),
                    pa.array([f.size for f in part], pa.int64())],
                    ["folder", "path", "file_name", "modified_at", "length"])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the bytes of each file."""
    from pyarrow import fs

    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            part, content = batch.slice(start, CHUNK_ROWS), []
            for path, name in zip(part.column("path").to_pylist(), part.column("file_name").to_pylist()):
                store, folder = fs.FileSystem.from_uri(path[:-len(name) - 1])
                with store.open_input_stream(f"{folder}/{name}") as file:
                    content.append(file.read())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(content, pa.binary())], [*part.schema.names, "content"])


def read_image_tree(spark: SparkSession, root: str,
                    folders: Sequence[str] = tuple(CLASS_FOLDERS)) -> DataFrame:
    """Files directly inside ``root/<folder>`` as the photo table.

    Spark's own file sources skip empty files and names that start with ``_``
    or ``.``, so tasks list the folders through the file system instead, one
    folder each, and then read the files spread over all cores.  Listing is
    not recursive; a missing folder fails the job.  ``file_id`` is a 63-bit
    hash of folder and name, the same wherever the tree lies.
    """
    ensure_workers_import()
    places = spark.createDataFrame([(f, f"{root.rstrip('/')}/{f}") for f in folders], "folder string, location string")
    listed = places.repartition(len(folders), "folder").mapInArrow(_list_folders, _LISTED)
    files = spread_for_python(listed, "path").mapInArrow(_read_files, f"{_LISTED}, content binary")
    return files.select(F.xxhash64("folder", "file_name").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("file_id"),
                        "path", "folder", "file_name", "modified_at", "length", "content")


def read_decoded_image_tree(spark: SparkSession, root: str,
                            folders: Mapping[str, int] = CLASS_FOLDERS) -> DataFrame:
    """Decode the photo files of ``root/<folder>``, labelled by folder.

    Output has the columns of the decoded-photo table; ``decode_error`` tells
    why a file is no complete photo.
    """
    return decode_images(list_images(read_image_tree(spark, root, tuple(folders)), folders))


def read_readings_csv(spark: SparkSession, path: str, site_name: str = "unknown",
                      columns: Mapping[str, str] = READINGS_CSV_COLUMNS) -> DataFrame:
    """A readings CSV (header row, survey column names) as the raw readings table.

    All fields are read as text, so that severity tokens such as ``NA`` or
    ``None`` reach the severity cleaning as typed, and are then cast.  The CSV
    has no key: ``reading_id`` is a 63-bit hash of a line's fields and of its
    number among equal lines, each of which is a reading of its own.  So it
    does not depend on how lines are ordered or cut into files.  Equal lines
    are counted before they are numbered, however many there are.

    Quoted fields may hold line breaks, so one task reads each file; deliver a
    large survey as many files in one folder.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    casts = {"sst_c": "double", "ph": "double", "latitude": "double", "longitude": "double"}
    fields = list(columns.values())
    lines = raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()],
                       F.col("_metadata.file_modification_time").alias("loaded_at"))
    numbered = lines.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"), F.max("loaded_at").alias("loaded_at")) \
        .withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    # A hash of several columns skips nulls, so each field goes in with its place.
    keyed = F.xxhash64(F.to_json(F.struct(*fields, "number")))
    flag = F.lower(F.trim(F.col("marine_heatwave")))
    return numbered.select(
        keyed.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("reading_id"),
        F.lit(site_name).alias("site_name"), "obs_date",
        *[F.col(c).try_cast(t).alias(c) for c, t in casts.items()],
        F.when(flag.isin("true", "1", "yes"), F.lit(True))
         .when(flag.isin("false", "0", "no"), F.lit(False)).alias("marine_heatwave"),
        "bleaching_severity", F.lit(None).cast("string").alias("remarks"), "loaded_at")
