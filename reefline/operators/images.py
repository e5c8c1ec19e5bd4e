"""Spark jobs over coral photos: listing, decoding, transforms, embeddings.

The photo table carries each file's bytes.  Listing and auditing are column
expressions; decoding and pixel transforms run as one ``mapInPandas`` stage
per chain, with the numpy helpers of ``operators.imaging``.  Random transform
parameters (flip flags, angle, jitter factors) are columns hashed from
``(seed, epoch, file_id)``, so a retried task or another partitioning gives the
same pixels.  Output is yielded in small chunks: a 224x224 tensor is ~600 KB,
so no batch holds more than ``CHUNK_ROWS`` of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefline.functions.hashing import draw_uniform
from reefline.operators import imaging
from reefline.operators.formats import DecodeError, decode_photo_rgb, photo_format
from reefline.session import ensure_workers_import

# Class folders of the photo tree and the label each one gives.
CLASS_FOLDERS: Mapping[str, int] = {"healthy_corals": 0, "bleached_corals": 1}
# File-name suffixes the dataset builder accepts (case-sensitive).
IMAGE_SUFFIXES = (".jpg", ".png", ".jpeg")
# Largest number of rows in one Arrow batch leaving an image task.
CHUNK_ROWS = 64

SEED = 42
ROTATION_DEGREES = 15.0
JITTER = 0.2


def spread_for_python(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a CPU-heavy Python stage evenly over tasks.

    Photo tables hold few rows per byte and row groups of uneven size.  The
    compressed bytes are therefore hash-partitioned by ``key``, at every table
    size alike; decoding them costs far more than moving them.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, key)


# ---------------------------------------------------------------- listing

def has_image_suffix(name: Column, suffixes: Sequence[str] = IMAGE_SUFFIXES) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def folder_label(folder: Column, folders: Mapping[str, int] = CLASS_FOLDERS) -> Column:
    expr = None
    for name, label in folders.items():
        expr = (F.when(folder == name, F.lit(label)) if expr is None
                else expr.when(folder == name, F.lit(label)))
    return expr


def list_images(files: DataFrame, folders: Mapping[str, int] = CLASS_FOLDERS,
                suffixes: Sequence[str] = IMAGE_SUFFIXES) -> DataFrame:
    """Files directly in a class folder with an accepted suffix, labelled by folder.

    Extra columns (such as ``content``) are kept.
    """
    label = folder_label(F.col("folder"), folders)
    return (files.where(F.col("folder").isin(*folders) & has_image_suffix(F.col("file_name"), suffixes))
            .withColumn("label", label))


# ---------------------------------------------------------------- decoding

DECODED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("decode_error", T.StringType()),
    T.StructField("format", T.StringType()),
])


def _decode_batches(batches: Iterator[pd.DataFrame], keep: Sequence[str] = ()) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {k: [] for k in ("file_id", "path", "label", "height", "width", "pixels", "decode_error", "format")}
        for file_id, path, label, content in zip(pdf["file_id"], pdf["path"], pdf["label"], pdf["content"]):
            out["file_id"].append(file_id)
            out["path"].append(path)
            out["label"].append(label)
            out["format"].append(photo_format(content or b""))
            try:
                img = decode_photo_rgb(content)
            except DecodeError as err:
                out["height"].append(None)
                out["width"].append(None)
                out["pixels"].append(None)
                out["decode_error"].append(err.reason)
                continue
            out["height"].append(img.shape[0])
            out["width"].append(img.shape[1])
            out["pixels"].append(img.tobytes())
            out["decode_error"].append(None)
        frame = pd.DataFrame(out).astype({"height": "Int32", "width": "Int32", "label": "Int32"})
        for c in keep:
            frame[c] = pdf[c].to_numpy()
        yield frame


def decode_images(listed: DataFrame, spread: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each file; ``decode_error`` is NULL when the file is a complete image.

    The format is told by content, never by file name.  Output: ``file_id,
    path, label, height, width, pixels`` (RGB bytes, rows top to bottom),
    ``decode_error`` and ``format``, then the ``keep`` columns of ``listed``
    unchanged.  ``spread``: ``listed`` is a file scan with narrow
    steps only (see ``spread_for_python``); pass False after a join.
    """
    ensure_workers_import()
    path = F.col("path") if "path" in listed.columns else F.lit(None).cast("string")
    label = F.col("label") if "label" in listed.columns else F.lit(None)
    keep = tuple(keep)
    narrow = listed.select("file_id", path.alias("path"), label.cast("int").alias("label"), "content", *keep)
    schema = T.StructType(list(DECODED_SCHEMA.fields) + [narrow.schema[c] for c in keep])
    staged = spread_for_python(narrow, "file_id") if spread else narrow
    return staged.mapInPandas(lambda batches: _decode_batches(batches, keep), schema)


def decoded_only(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("decode_error").isNull()).drop("decode_error")


def undecodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("decode_error").isNotNull()).select(
        "file_id", F.col("decode_error").alias("reason"))


AUDIT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        reasons = []
        for early, content in zip(pdf["early"], pdf["content"]):
            if early is not None:
                reasons.append(early)
                continue
            try:
                decode_photo_rgb(content)
                reasons.append("ok")
            except DecodeError:
                reasons.append("undecodable")
        yield pd.DataFrame({"file_id": pdf["file_id"], "folder": pdf["folder"], "reason": reasons})


def audit_files(files: DataFrame, folders: Mapping[str, int] = CLASS_FOLDERS,
                suffixes: Sequence[str] = IMAGE_SUFFIXES) -> DataFrame:
    """Every file with the first reason the builder would skip it, or ``ok``.

    Only files that pass the folder, suffix and size checks are decoded.
    """
    early = (F.when(~F.col("folder").isin(*folders), F.lit("not_class_folder"))
             .when(~has_image_suffix(F.col("file_name"), suffixes), F.lit("bad_extension"))
             .when(F.col("length") == 0, F.lit("empty")))
    staged = files.select("file_id", "folder", early.alias("early"),
                          F.when(early.isNull(), F.col("content")).alias("content"))
    ensure_workers_import()
    return (spread_for_python(staged, "file_id").mapInPandas(_audit_batches, AUDIT_SCHEMA)
            .withColumn("used", F.col("reason") == "ok"))


# ---------------------------------------------------------------- random parameters

def augmentation_parameters(df: DataFrame, seed: int = SEED, epoch: int = 0,
                            degrees: float = ROTATION_DEGREES, jitter: float = JITTER) -> DataFrame:
    """Add flip flags, rotation angle and jitter factors hashed from (seed, epoch, file_id)."""
    def u(tag):
        return draw_uniform(seed, tag, F.lit(epoch), "file_id")
    return df.withColumns({
        "hflip": u("hflip") < 0.5,
        "vflip": u("vflip") < 0.5,
        "angle": F.lit(-degrees) + F.lit(2 * degrees) * u("rotate"),
        "brightness": F.lit(1 - jitter) + F.lit(2 * jitter) * u("brightness"),
        "contrast": F.lit(1 - jitter) + F.lit(2 * jitter) * u("contrast"),
        "brightness_first": u("jitter_order") < 0.5,
    })


# ---------------------------------------------------------------- chains

# Step names a chain may contain, in the order the training chain applies them.
TRAIN_STEPS = ("resize", "hflip", "vflip", "rotate", "jitter", "tensor")
EVAL_STEPS = ("resize", "tensor")
_RANDOM_STEPS = ("hflip", "vflip", "rotate", "jitter")


#: A step by name, or any function from an RGB array to another.
Step = str | Callable[[np.ndarray], np.ndarray]
#: A function from a normalized tensor to 128 values, or the location of an ONNX model.
Encoder = str | Callable[[np.ndarray], np.ndarray]


def _apply(step: Step, img: np.ndarray, row: dict, size: int) -> np.ndarray:
    if callable(step):
        return step(img)
    if step == "resize":
        return imaging.resize(img, size, size)
    if step == "hflip":
        return imaging.hflip(img) if row["hflip"] else img
    if step == "vflip":
        return imaging.vflip(img) if row["vflip"] else img
    if step == "rotate":
        return imaging.rotate(img, float(row["angle"]))
    if step == "jitter":
        return imaging.color_jitter(img, float(row["brightness"]), float(row["contrast"]),
                                    bool(row["brightness_first"]))
    raise ValueError(f"unknown image step {step!r}")


def _input_image(row: dict, raw_input: bool) -> np.ndarray | None:
    """The row's photo as an RGB array; None without pixels."""
    data = row["data" if raw_input else "pixels"]
    if not data:
        return None
    height, width = int(row["height"]), int(row["width"])
    if raw_input:
        return imaging.raw_to_rgb(height, width, int(row["channels"]), data)
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)


def _chain_batches(batches, steps, output, size, encoder, raw_input, passthrough):
    for pdf in batches:
        records = pdf.to_dict("records")
        for start in range(0, len(records), CHUNK_ROWS):
            out = []
            for row in records[start:start + CHUNK_ROWS]:
                rec = {k: row[k] for k in passthrough}
                img = _input_image(row, raw_input)
                if img is None:
                    out.append(rec | dict.fromkeys(_OUTPUT_COLUMNS[output]))
                    continue
                for step in steps:
                    if step == "tensor":
                        break
                    if step in _RANDOM_STEPS and not row.get("augment", True):
                        continue
                    img = _apply(step, img, row, size)
                if output == "pixels":
                    rec.update(height=img.shape[0], width=img.shape[1], pixels=img.tobytes())
                else:
                    rec["embedding"] = imaging.embed(imaging.to_tensor(img), encoder)
                out.append(rec)
            yield pd.DataFrame(out, columns=list(passthrough) + _OUTPUT_COLUMNS[output])


def _tensor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``pixels``, the last column, by normalized tensors.

    Their floats go to Arrow as they are; pandas would make a Python object of each.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, CHUNK_ROWS):
            batch = whole.slice(start, CHUNK_ROWS)
            tensors = []
            for height, width, data in zip(*(batch.column(c).to_pylist() for c in ("height", "width", "pixels"))):
                if data is not None:
                    img = np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)
                    tensors.append(imaging.to_tensor(img).reshape(-1))
            missing = batch.column("pixels").is_null()
            lengths = np.zeros(batch.num_rows, dtype=np.int64)
            lengths[~missing.to_numpy(zero_copy_only=False)] = [len(t) for t in tensors]
            offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            values = pa.array(np.concatenate(tensors) if tensors else np.zeros(0, np.float32), pa.float32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, values, mask=missing)],
                [*batch.schema.names[:-1], "tensor"])


_OUTPUT_COLUMNS = {"pixels": ["height", "width", "pixels"],
                   "embedding": ["embedding"]}
_OUTPUT_FIELDS = {
    "pixels": [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
               T.StructField("pixels", T.BinaryType())],
    "embedding": [T.StructField("embedding", T.ArrayType(T.FloatType()))],
}
_PARAM_COLUMNS = ("augment", "hflip", "vflip", "angle", "brightness", "contrast", "brightness_first")


def load_encoder(spark: SparkSession, location: str) -> imaging.OnnxEncoder:
    """The ONNX encoder stored at ``location``, read once and shipped to the workers."""
    files = spark.read.format("binaryFile").load(location).select("content").collect()
    return imaging.OnnxEncoder(bytes(files[0]["content"]))


def transform_images(df: DataFrame, steps: Sequence[Step], output: str = "pixels",
                     keep: Sequence[str] = ("file_id",), size: int = imaging.MODEL_SIZE,
                     encoder: Encoder | None = None, raw_input: bool = False) -> DataFrame:
    """Run a chain of image steps as one Arrow-batched stage.

    ``df`` holds decoded images (``height``, ``width``, ``pixels``) or, with
    ``raw_input``, request images (``height``, ``width``, ``channels``,
    ``data``), plus the parameter columns of ``augmentation_parameters`` when
    the chain has random steps.  ``output`` is ``pixels`` (RGB bytes),
    ``tensor`` (normalized channel-first floats) or ``embedding`` (128 values
    from ``encoder``, the grid encoder when None; another number of values fails
    the job).  Steps and encoder can be the caller's own functions, which are
    shipped to the workers.  ``keep`` columns pass through unchanged.  Rows whose ``augment`` column is false skip the random
    steps, and rows without pixels get null outputs.  The stage is narrow:
    pixels stay in the task that read them.
    """
    steps = tuple(steps)
    if isinstance(encoder, str):
        encoder = load_encoder(df.sparkSession, encoder)
    image_cols = ["height", "width", "channels", "data"] if raw_input else ["height", "width", "pixels"]
    params = [c for c in _PARAM_COLUMNS if c in df.columns]
    narrow = df.select(*dict.fromkeys([*keep, *image_cols, *params]))
    keep_fields = [f for f in narrow.schema.fields if f.name in keep]
    made = "pixels" if output == "tensor" else output
    schema = T.StructType(keep_fields + _OUTPUT_FIELDS[made])
    keep = tuple(keep)

    def run(batches):
        return _chain_batches(batches, steps, made, size, encoder, raw_input, keep)

    ensure_workers_import()
    changed = narrow.mapInPandas(run, schema)
    if output != "tensor":
        return changed
    tensors = T.StructType(schema.fields[:-1] + [T.StructField("tensor", T.ArrayType(T.FloatType()))])
    return changed.mapInArrow(_tensor_batches, tensors)
