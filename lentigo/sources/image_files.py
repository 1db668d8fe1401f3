"""Ingestion of image files stored as ``<patient_id>/<image_id>.<extension>`` at any directory depth.

Characters that are invalid in file names are percent-encoded, as in a URL.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, try_url_decode

from lentigo.imaging import png
from lentigo.operators.arrow import append_columns
from lentigo.sources.buckets import estimate_bucket_count, write_bucketed
from lentigo.sources.file_listing import list_files, read_files
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.storage import Storage
from lentigo.workspace import scratch_tables

# At a few kilobytes per tile, this gives bucket files of about 100 MB.
IMAGES_PER_BUCKET = 25_000

_PARTITIONS_PER_TASK = 200


def pack_image_files(
    folder: str,
    out: OutputFolder,
    name: str,
    extension: str = "png",
    replace: bool = True,
) -> None:
    """Write the ``image_id``, ``patient_id`` and raw ``content`` of every non-empty file, bucketed by image ID.

    A distributed listing is first written to ``<name>_manifest``. Paths are partitioned by bucket before any file
    is opened, so a patient with many images is spread across all tasks and image data is never shuffled.
    """
    storage = Storage.of(out.spark, folder)
    manifest_name = f"{name.removesuffix('.parquet')}_manifest"
    with scratch_tables(out.spark, "listing") as materializer:
        files_df = list_files(out.spark, storage, materializer).where(
            col("path").endswith(f".{extension}")
        )
        out.write(
            manifest_name,
            files_df.select(*_extract_ids(col("path")), "path"),
            replace=replace,
        )
    manifest_df = out.read(manifest_name)
    n_buckets = estimate_bucket_count(out.spark, manifest_df.count(), IMAGES_PER_BUCKET)
    images_df = read_files(
        manifest_df.repartition(n_buckets, "image_id"), storage
    ).where("length(content) > 0")
    write_bucketed(images_df, out.location(name), "image_id", n_buckets, replace)


def pack_transcoded_files(
    folder: str, out: OutputFolder, name: str, extension: str, replace: bool = True
) -> None:
    """Like ``pack_image_files``, but transcode to PNG. Decoding needs Spark's image source, so Spark lists the files."""
    n_files = _scan_image_files(out.spark, folder, "binaryFile", extension).count()
    n_buckets = estimate_bucket_count(out.spark, n_files, IMAGES_PER_BUCKET)
    images_df = read_transcoded_files(out.spark, folder, extension).repartition(
        n_buckets, "image_id"
    )
    write_bucketed(images_df, out.location(name), "image_id", n_buckets, replace)


def read_transcoded_files(
    spark: SparkSession, folder: str, extension: str = "jpg"
) -> DataFrame:
    """Read JPEG files, or any other format the JVM can decode, as IDs and PNG-encoded ``content``.

    The content is null for files that cannot be decoded.
    """

    def transcode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(_encode_png, batch["image"].to_pylist()), pa.binary())]

    images_df = _scan_image_files(spark, folder, "image", extension).select(
        *_extract_ids(_percent_decode(col("image.origin"))), "image"
    )
    return append_columns(
        images_df, transcode, "content binary", drop=["image"], max_rows=256
    )


def _scan_image_files(
    spark: SparkSession, folder: str, source_format: str, extension: str
) -> DataFrame:
    """Load and coalesce the files. Spark's 4 MB file open cost would otherwise give 32 tiles per task and output file."""
    files_df = spark.read.load(
        folder, source_format, recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )
    n_tasks = files_df.rdd.getNumPartitions() // _PARTITIONS_PER_TASK
    return files_df.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))


def _extract_ids(path: Column) -> list[Column]:
    path_pattern = r"([^/]*)/([^/]*)\.[^./]*\z"
    return [
        _percent_decode(regexp_extract(path, path_pattern, 2)).alias("image_id"),
        _percent_decode(regexp_extract(path, path_pattern, 1)).alias("patient_id"),
    ]


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name. Plus signs are preserved, and invalidly encoded names are returned unchanged."""
    return coalesce(try_url_decode(F.replace(name, lit("+"), lit("%2B"))), name)


def _encode_png(image: dict) -> bytes | None:
    if image["height"] <= 0:
        return None
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    is_bgr = image["nChannels"] >= 3
    return png.encode(pixels[:, :, [2, 1, 0] if is_bgr else [0, 0, 0]])
