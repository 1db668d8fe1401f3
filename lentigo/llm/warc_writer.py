"""Write pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import itertools
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    timestamp_add,
    unix_seconds,
    when,
)

from lentigo.llm.expressions import document_key, text_or_empty
from lentigo.llm.joins import join_salted
from lentigo.llm.warc_format import (
    END_OF_HEADERS,
    END_OF_RECORD,
    GZIP_WINDOW,
    PAGE_ID_HEADER,
)
from lentigo.sources.storage import Storage
from lentigo.workspace import list_names, ensure_folder, scratch_tables, ship_package

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
    fetched_at: Column | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> int:
    """Write one record per page and one archive per task, and return the number of archives.

    ``folder`` must be new or empty and on shared storage. A folder that executors cannot access is rejected
    up front.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest ID gets a response record, and the others get revisit records that refer to it.
    Each record is a separate gzip member unless ``gzip_level`` is ``None``. The ``Page-ID`` header holds the ID.

    Null HTML defaults to an empty payload, a null URL to ``about:blank``, and a missing ``fetched_at`` to the
    Unix epoch. Line breaks in URLs are percent-encoded. Duplicate rows produce duplicate records. A page with
    a null ID always gets a response record. Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ensure_folder(spark, folder)
    storage = Storage.of(spark, folder)
    ship_package(spark)
    epoch_seconds = lit(None) if fetched_at is None else unix_seconds(fetched_at)
    captures = pages.select(
        document_key(id_col, html_col).alias("page"),
        coalesce(col(url_col).cast("string"), lit("about:blank")).alias("url"),
        coalesce(epoch_seconds, lit(0)).cast("long").alias("seconds"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    with scratch_tables(spark, "warc") as store:
        eligible = captures.where(
            col("page.id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        digests = store(eligible.select("page", "digest"))
        groups = digests.groupBy("digest").agg(
            F.min("page.id").alias("original"), count("*").alias("size")
        )
        dup_groups = store(groups.where(col("size") > 1))
        dup_pages = join_salted(
            digests,
            dup_groups.drop("size"),
            "digest",
            dup_groups.drop("original"),
            "page",
        )
        revisits = store(
            dup_pages.where(col("page.id") != col("original"))
            .select("page", "original")
            .distinct()
        )
        records = captures.join(revisits, "page", "left").select(
            _build_record().alias("record")
        )
        return records.mapInArrow(
            partial(_write_archive, storage, gzip_level), "n_records long"
        ).count()


def _build_record() -> Column:
    """Build a serialized WARC record. Revisit records keep the HTTP headers and omit the payload."""
    is_revisit = col("original").isNotNull()
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header_block = _build_header_block("HTTP/1.1 200 OK", http_headers)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    timestamp_utc = timestamp_add(
        "SECOND", col("seconds"), lit("1970-01-01").cast("timestamp_ntz")
    )
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page.id")),
        "WARC-Date": date_format(timestamp_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": _escape_newlines(col("url")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        PAGE_ID_HEADER: _escape_newlines(col("page.id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header_block) + length(body),
    }
    return concat(
        _build_header_block("WARC/1.1", warc_headers),
        http_header_block,
        body,
        lit(END_OF_RECORD),
    )


def _build_header_block(start_line: str, headers: dict[str, Column]) -> Column:
    """Serialize the start line, one line per non-null header, and the terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return concat(
        concat_ws("\r\n", lit(start_line), *lines).cast("binary"), lit(END_OF_HEADERS)
    )


def _escape_newlines(value: Column) -> Column:
    return replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _record_id(page_id: Column) -> Column:
    """Derive a name-based UUID from the page ID and payload digest, so that it is stable across retries."""
    md5_hex = md5(concat_ws(":", page_id.cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archive(
    storage: Storage, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it on completion, so that retries are idempotent."""
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    first_record = next(records, None)
    if first_record is None:
        return
    file_system = storage.file_system
    path = storage.path
    file_name = f"part-{TaskContext.get().partitionId():05}.warc{'' if gzip_level is None else '.gz'}"
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for record in itertools.chain([first_record], records):
            archive.write(
                record
                if gzip_level is None
                else zlib.compress(record, gzip_level, GZIP_WINDOW)
            )
            n_records += 1
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"n_records": [n_records]})
