"""Streaming ingestion jobs: CSV ingestion, per-patient statistics and the lesion-image join."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lentigo.functions import ieee, sql
from lentigo.schema import MEASUREMENTS
from lentigo.session import run_concurrently
from lentigo.sources.batch_table import AppendTable, UpsertTable
from lentigo.sources.csv_files import (
    LINE_SCHEMA,
    STATUSES,
    accepted_rows,
    validate_headers,
    parse_lines,
    rejected_lines,
)
from lentigo.sources.outputs import OutputFolder
from lentigo.streaming.runner import run_foreach_batch, read_stream, run_available_now
from lentigo.workspace import materialize


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append deduplicated CSV lines to ``lesions`` or ``quarantine`` and return line counts per file.

    Duplicates can arrive at any time and any number of times. Previously seen line IDs are kept in keyed
    state, and each micro-batch looks up only its own IDs.
    """
    out = OutputFolder.for_job(spark, output_dir, "stream_csv_ingest")
    lines = read_stream(spark, data_dir, "metadata_csv", files_per_batch, LINE_SCHEMA)
    transforms = {
        "lesions": accepted_rows,
        "quarantine": rejected_lines,
        "tallies": _count_lines_by_file,
    }
    parsed_lines = parse_lines(lines)
    tables = {
        name: AppendTable(out.subfolder(name), transform(parsed_lines).schema)
        for name, transform in transforms.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = materialize(batch_df)
        validate_headers(new_lines)
        parsed = materialize(parse_lines(new_lines))
        run_concurrently(
            spark,
            *(
                partial(tables[name].append, transform(parsed), batch_id)
                for name, transform in transforms.items()
            ),
        )

    run_foreach_batch(lines.dropDuplicates(["line_id"]), process_batch, out)
    line_counts = tables["tallies"].read()
    return line_counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in line_counts.columns[1:])
    )


def stream_patient_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each test patient's mean and standard deviation per measurement into ``statistics``.

    Non-finite values are ignored. The state is one row of running moments per patient, partially aggregated
    before the shuffle.
    """
    out = OutputFolder.for_job(spark, output_dir, "stream_patient_stats")
    lesions = read_stream(spark, data_dir, "test_metadata", files_per_batch)
    finite_df = sql.with_expressions(
        lesions, {name: ieee.finite_or_null(name) for name in MEASUREMENTS}
    )
    moments_sql = sql.array(
        f"('{name}' AS column_name, count({name}) AS n_values, "
        f"avg({name}) AS mean_value, stddev_samp({name}) AS std_value)"
        for name in MEASUREMENTS
    )
    statistics = (
        finite_df.groupBy("patient_id")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n_lesions",
                    "max(received_at) AS last_received_at",
                    f"{moments_sql} AS m",
                ],
            )
        )
        .selectExpr("*", "inline(m)")
        .select(
            "patient_id",
            "column_name",
            "n_lesions",
            "n_values",
            "mean_value",
            "std_value",
            "last_received_at",
        )
    )
    table = UpsertTable(
        out.subfolder("statistics"), statistics.schema, ["patient_id", "column_name"]
    )
    # Materialize the batch even if it was already written, because evaluating it commits the streaming state.
    run_foreach_batch(
        statistics,
        lambda batch_df, batch_id: table.upsert(materialize(batch_df), batch_id),
        out,
    )
    return table.read()


def stream_attach_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join lesions to their images and append the matches to ``pairs``; return matched and unmatched rows.

    Image bytes are written once, to ``images``, and referenced by ID. Either side can be arbitrarily late,
    so the few fields the join needs are kept in keyed state. Each micro-batch accesses only its own keys.
    """
    out = OutputFolder.for_job(spark, output_dir, "stream_attach_images")
    lesions = read_stream(spark, data_dir, "test_metadata", files_per_batch)
    images = read_stream(spark, data_dir, "test_images", files_per_batch)
    image_sink = images.writeStream.format("parquet").option(
        "path", out.location("images")
    )
    run_available_now(image_sink, out, checkpoint="images_checkpoint")

    image_struct_sql = "struct(patient_id, received_at, CAST(length(content) AS BIGINT) AS n_bytes) AS image"
    events = lesions.selectExpr(
        "image_id", "struct(patient_id, received_at) AS lesion"
    ).unionByName(
        images.selectExpr("image_id", image_struct_sql), allowMissingColumns=True
    )
    join_state = events.groupBy("image_id").agg(
        *(F.min(side).alias(side) for side in ("lesion", "image"))
    )
    matched_table, unmatched_table = (
        AppendTable(out.subfolder(name), join_state.schema)
        for name in ("pairs", "came_alone")
    )
    is_matched = "lesion IS NOT NULL AND image IS NOT NULL"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = materialize(batch_df)
        matched_table.append(updated_df.where(is_matched), batch_id)
        unmatched_table.append(updated_df.where(f"NOT ({is_matched})"), batch_id)

    run_foreach_batch(join_state, process_batch, out)
    pending_df = unmatched_table.read().join(
        matched_table.read(), "image_id", "left_anti"
    )
    return pending_df.unionByName(matched_table.read()).selectExpr(
        "image_id",
        "coalesce(lesion.patient_id, image.patient_id) AS patient_id",
        f"IF({is_matched}, 'paired', IF(image IS NULL, 'awaiting_image', 'awaiting_metadata')) AS status",
        "image.n_bytes",
        "(unix_micros(image.received_at) - unix_micros(lesion.received_at)) / 1e6 AS lag_seconds",
    )


def _count_lines_by_file(parsed: DataFrame) -> DataFrame:
    status_counts = (
        expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES
    )
    positive_count = expr("count_if(target = 1) AS n_positives")
    return parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"), *status_counts, positive_count
    )
