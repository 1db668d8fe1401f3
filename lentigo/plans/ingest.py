"""Jobs that ingest metadata and images into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, sha2

from lentigo.imaging.preprocess import probe_images
from lentigo.operators.frames import assert_no_violations, join_bucketed, get_scan_bytes
from lentigo.operators.ordering import take_first_rows
from lentigo.schema import DEBUG_ROWS, LESION_SCHEMA, UNLABELLED
from lentigo.session import run_concurrently
from lentigo.sources.batch_table import UpsertTable
from lentigo.sources.buckets import estimate_bucket_count, write_bucketed
from lentigo.sources.csv_files import (
    accepted_rows,
    validate_headers,
    parse_lines,
    read_metadata_csv,
    rejected_lines,
)
from lentigo.sources.csv_inference import InferredCsv, read_csv_lines
from lentigo.sources.image_files import pack_image_files, pack_transcoded_files
from lentigo.sources.lesion_store import LesionStore
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import (
    run_for_both_datasets,
    read_images,
    read_lesions,
    read_table,
    table_path,
)
from lentigo.workspace import materialize

_BYTES_PER_BUCKET = 128 << 20


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse and validate the incoming CSV lines, returning one row per distinct data line with its status.

    Writes valid rows to ``lesions`` and rejected lines to ``quarantine``. With ``strict``, an invalid
    line fails the job before anything is written.
    """
    output = OutputFolder.for_job(spark, output_dir, "csv_scan")
    parsed_df = _parse_deliveries(spark, data_dir)
    if strict:
        assert_no_violations(
            rejected_lines(parsed_df).drop("line_text"), "a delivery has bad lines"
        )
    run_concurrently(
        spark,
        lambda: output.write("lesions", accepted_rows(parsed_df)),
        lambda: output.write("quarantine", rejected_lines(parsed_df)),
    )
    return parsed_df.selectExpr(
        "line_id", "file_name", "line_no", "status", *LESION_SCHEMA.names
    )


def csv_infer_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Infer the schema of ``metadata_csv``, or of the files at ``csv_path``; return one row per file and column.

    Each column gets the narrowest of bigint, double or string that fits all its values, per file and across files.
    Writes well-formed lines to ``rows`` using the merged schema, and malformed lines to ``quarantine``.
    """
    output = OutputFolder.for_job(spark, output_dir, "csv_infer_types")
    lines_df = (
        read_csv_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "metadata_csv").distinct()
    )
    inferred_csv = InferredCsv.of_lines(lines_df)
    run_concurrently(
        spark,
        lambda: output.write("rows", inferred_csv.typed_rows()),
        lambda: output.write("quarantine", inferred_csv.malformed_lines()),
    )
    return inferred_csv.columns


def metadata_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming corrections and new lesions into the stored training table, and return the result.

    The first run initializes ``lesion_store`` from ``train_metadata``; later runs with the same ``output_dir``
    write only incremental changes. Rejected lines accumulate in ``quarantined_lines``.
    """
    output = OutputFolder.for_job(spark, output_dir, "metadata_upsert")
    store = LesionStore(output.subfolder("lesion_store"))
    parsed_df, _ = run_concurrently(
        spark,
        lambda: _parse_deliveries(spark, data_dir),
        lambda: store.initialize(read_lesions(spark, data_dir, "train")),
    )
    rejected_df = rejected_lines(parsed_df)
    quarantine_table = UpsertTable(
        output.subfolder("quarantined_lines"), rejected_df.schema, ["line_id"]
    )
    run_concurrently(
        spark,
        lambda: store.merge(accepted_rows(parsed_df)),
        lambda: quarantine_table.upsert(rejected_df, quarantine_table.next_batch()),
    )
    return store.read().drop("sent_at")


def debug_limit(
    spark: SparkSession, data_dir: str, n_rows: int = DEBUG_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` raw training lesions by id for a debug run. A patient's lesions may be incomplete."""
    return take_first_rows(
        read_table(spark, data_dir, "train_metadata"), "image_id", n_rows
    )


def image_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join each lesion to its image by id and validate the image; the status is ok, unreadable or missing.

    In a single pass, writes valid images with their labels to ``lesion_images/part=images`` and the remaining
    lesions to ``lesion_images/part=quarantine``. With ``strict``, any quarantined lesion fails the job.
    """

    def validate_images(dataset: str) -> DataFrame:
        label_col = col("target") if dataset == "train" else lit(UNLABELLED)
        lesions_df = read_table(spark, data_dir, f"{dataset}_metadata").withColumn(
            "target", label_col
        )
        images_df = read_images(spark, data_dir, dataset).withColumn("found", lit(True))
        joined_df = join_bucketed(
            images_df,
            lesions_df.select("image_id", "patient_id", "target"),
            "image_id",
            "right",
        )
        return probe_images(joined_df).select(
            "image_id",
            "patient_id",
            "target",
            expr(
                "CASE WHEN readable THEN 'ok' WHEN found THEN 'unreadable' ELSE 'missing' END AS status"
            ),
            expr("CAST(length(content) AS BIGINT) AS n_bytes"),
            *(
                expr(f"IF(readable, {name}, NULL) AS {name}")
                for name in ("height", "width", "content")
            ),
        )

    output = OutputFolder.for_job(spark, output_dir, "image_load")
    validated_df = run_for_both_datasets(spark, validate_images).selectExpr(
        "*", "IF(status = 'ok', 'images', 'quarantine') AS part"
    )
    stored_df = output.store("lesion_images", validated_df, partition_by=["part"])
    if strict:
        assert_no_violations(
            stored_df.where("part = 'quarantine'").select("image_id", "status"),
            "lesions lack a readable image",
        )
    return stored_df.drop("content", "part")


def image_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite both image tables bucketed by id; return each lesion's image size and SHA-256 from the new tables.

    This is the last time the images are shuffled. Once the bucketed tables are in a data directory, jobs that join
    images by id shuffle only the other side of the join, regardless of its size.
    """
    output = OutputFolder.for_job(spark, output_dir, "image_store")

    def bucket_images(dataset: str) -> DataFrame:
        images_df = read_table(spark, data_dir, f"{dataset}_images")
        output_path = table_path(output.path, f"{dataset}_images")
        n_buckets = estimate_bucket_count(
            spark, get_scan_bytes(images_df), _BYTES_PER_BUCKET
        )
        write_bucketed(
            images_df.repartition(n_buckets, "image_id"),
            output_path,
            "image_id",
            n_buckets,
        )
        lesions_df = read_table(spark, data_dir, f"{dataset}_metadata").select(
            "image_id", "patient_id"
        )
        return _compute_digests(
            join_bucketed(
                read_images(spark, output.path, dataset),
                lesions_df,
                "image_id",
                "right",
            )
        )

    return run_for_both_datasets(spark, bucket_images)


def ingest_image_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of PNG files into the ``images`` table; return each file's ids, size and SHA-256."""
    output = OutputFolder.for_job(spark, output_dir, "ingest_image_folder")
    pack_image_files(folder, output, "images")
    return _compute_digests(output.read("images"))


def import_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    metadata_csv: str,
    image_folder: str,
    id_column: str = "image_id",
    extension: str = "png",
) -> None:
    """Create the ``train`` or ``test`` tables in ``data_dir`` from a metadata CSV and a folder of images."""
    output = OutputFolder.for_job(spark, data_dir, "import_dataset")
    pack_files = pack_image_files if extension == "png" else pack_transcoded_files
    output.write(
        f"{dataset}_metadata.parquet",
        read_metadata_csv(spark, metadata_csv, id_column),
        replace=False,
    )
    pack_files(
        image_folder, output, f"{dataset}_images.parquet", extension, replace=False
    )


def _compute_digests(images_df: DataFrame) -> DataFrame:
    size_col = length("content").cast("long").alias("n_bytes")
    digest_col = sha2("content", 256).alias("sha256")
    return images_df.select("image_id", "patient_id", size_col, digest_col)


def _parse_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "metadata_csv")
    parsed_df, _ = run_concurrently(
        spark,
        lambda: materialize(parse_lines(lines_df.distinct())),
        lambda: validate_headers(lines_df),
    )
    return parsed_df
