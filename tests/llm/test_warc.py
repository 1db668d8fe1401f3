"""Tests for WARC reading and writing. All data is synthetic, and some payloads deliberately mimic WARC records."""

import gzip
import hashlib
import random
import tracemalloc
from contextlib import nullcontext
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from lentigo.llm.warc_format import open_range
from lentigo.llm.warc_reader import read_warc
from lentigo.llm.warc_writer import write_warc
from lentigo.operators.frames import create_local_df
from lentigo.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    sorted_tuples,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, content_length: int | None = None) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (content_length or len(block), block)
    )


def stored_member(data: bytes) -> bytes:
    """Return an uncompressed gzip member, so that its content appears verbatim in the file."""
    return gzip.compress(data, compresslevel=0)


@pytest.mark.parametrize("gzip_level", [1, None])
def test_round_trip_with_revisits(spark, salted, tmp_path, gzip_level):
    rng = random.Random(18)
    hot_html = random_text(rng, 50)
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    htmls = [*[hot_html] * 30, *[html_100_bytes, html_99_bytes, *EDGE_CASE_TEXTS] * 2]
    htmls += [record(b"inner").decode() * 9, random_text(rng, 200_000)]
    rows = [(100 - i, f"http://a.test/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[0],
        rows[29],
        (None, None, hot_html),
        (500, "http://a.test/\r\nWARC-Type: forged", "x"),
    ]
    output_dir = str(tmp_path / "with space%20")
    pages_df = add_conflicting_columns(
        create_local_df(spark, rows, PAGE_SCHEMA).repartition(3)
    )
    assert (
        write_warc(
            pages_df,
            output_dir,
            gzip_level=gzip_level,
            fetched_at=timestamp_seconds(lit(86_401)),
        )
        > 0
    )

    records = read_warc(spark, output_dir, split_bytes=200_000).collect()
    responses = {
        r.headers["warc-record-id"]: r
        for r in records
        if r.headers["warc-type"] == "response"
    }
    restored = []
    for row in records:
        response = responses[
            row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        ]
        assert (
            row.headers["warc-payload-digest"]
            == f"sha256:{hashlib.sha256(response.payload).hexdigest()}"
        )
        assert row.headers["warc-date"] == "1970-01-02T00:00:01Z"
        assert row.headers["warc-type"] == "response" or not row.payload
        restored.append(
            (
                row.headers.get("page-id"),
                response.payload.decode(),
                response.headers.get("page-id"),
            )
        )

    def get_canonical_page_id(page_id: int | None, html: str | None) -> int | None:
        is_dedup_eligible = page_id is not None and len((html or "").encode()) >= 100
        return (
            min(i for i, _, other_html in rows if other_html == html and i is not None)
            if is_dedup_eligible
            else page_id
        )

    expected = [
        (i and str(i), html or "", i and str(get_canonical_page_id(i, html)))
        for i, _, html in rows
    ]
    assert sorted_tuples(restored) == sorted_tuples(expected)
    uris = {r.headers["warc-target-uri"] for r in records}
    assert {"about:blank", "http://a.test/%0D%0AWARC-Type: forged"} < uris
    if gzip_level:
        assert all(
            gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
            for path in Path(output_dir).iterdir()
        )


@pytest.mark.parametrize("split_bytes", [41, 1000, None])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    for name, encode in {"plain.warc": bytes, "members.warc.gz": stored_member}.items():
        inner_archive = b"".join(encode(record(b"inner %d" % i)) for i in range(6))
        # This embedded record ends at the same offset as its enclosing record, so its successor is a real record.
        end_aligned_block = b"x" + record(b"tail")[:-4]
        magic_bytes = b"WARC/1.1\r\n\x1f\x8b\x08" * 5
        blocks = [
            b"first",
            inner_archive,
            end_aligned_block,
            b"",
            record(b"cut", 10**9),
            magic_bytes,
            b"last",
        ]
        members = [encode(record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(members))
        expected += [
            (name, sum(map(len, members[:i])), block) for i, block in enumerate(blocks)
        ]
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_bytes(record(b"not an archive"))
    actual = read_warc(spark, str(tmp_path), split_bytes).collect()
    assert sorted(
        (Path(row.file).name, row.offset, bytes(row.payload)) for row in actual
    ) == sorted(expected)


def test_corrupt_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    valid_records = [record(b"%d" % i * 100) for i in range(4)]
    (tmp_path / "damaged.warc").write_bytes(
        valid_records[0] + valid_records[1] + valid_records[2][:-30] + valid_records[3]
    )
    with pytest.raises(
        Exception, match=f"no valid WARC record at offset {2 * len(valid_records[0])}"
    ):
        read_warc(spark, str(tmp_path), 200).collect()
    (tmp_path / "stray.warc").write_bytes(valid_records[0] + b"\r\n" + valid_records[1])
    (tmp_path / "stream.warc.gz").write_bytes(
        stream := gzip.compress(b"".join(valid_records))
    )
    rows = read_warc(spark, str(tmp_path), 200, strict=False).collect()
    record_size = len(valid_records[0])
    assert sorted(Path(row.file).name for row in rows if not row.is_break) == [
        "damaged.warc"
    ] * 2 + ["stray.warc"]
    assert {
        (Path(row.file).name, row.offset, row.length) for row in rows if row.is_break
    } == {
        ("damaged.warc", 2 * record_size, 2 * record_size - 30),
        ("stray.warc", record_size, record_size + 2),
        ("stream.warc.gz", 0, len(stream)),
    }


def test_round_trip_on_viewfs(spark, mounted_workspace):
    output_dir = f"viewfs://{mounted_workspace.name}/shared/archives"
    assert (
        write_warc(
            create_local_df(spark, [(1, "http://a.test", "<p>")], PAGE_SCHEMA),
            output_dir,
        )
        == 1
    )
    assert [row.payload for row in read_warc(spark, output_dir).collect()] == [b"<p>"]


@pytest.mark.parametrize("opening", [b"not a record", record(b"the first of many")])
def test_rejects_large_invalid_member_without_full_decompression(tmp_path, opening):
    path = tmp_path / "stream.warc.gz"
    path.write_bytes(gzip.compress(opening + bytes(64 << 20), compresslevel=1))
    with open_range(str(path), 0, 100) as archive:
        tracemalloc.start()
        parsed_record, (_, peak_bytes) = (
            archive.record_at(0, with_block=False),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
    assert parsed_record is None
    assert peak_bytes < 8 << 20


@pytest.mark.parametrize("n_bytes", [0, 5000, (1 << 20) - 62, 1 << 20, 5 << 20])
def test_finds_next_offset_for_any_member_size(tmp_path, n_bytes):
    blocks = [bytes(n_bytes), random.Random(3).randbytes(n_bytes)]
    members = [gzip.compress(record(block), compresslevel=1) for block in blocks]
    path, offset = tmp_path / "sizes.warc.gz", 0
    path.write_bytes(b"".join(members) + members[1][:-3])
    with open_range(str(path), 0, 100) as archive:
        for block, member in zip(blocks, members, strict=True):
            parsed_record = archive.record_at(offset, with_block=True)
            offset += len(member)
            assert (parsed_record.block, parsed_record.successor) == (block, offset)
        assert archive.record_at(offset, with_block=True) is None


def test_records_are_not_auto_broadcast(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(record(b"only"))
    joined_df = (
        spark.range(10**9)
        .toDF("offset")
        .join(read_warc(spark, str(tmp_path)), "offset")
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_offsets_are_never_broadcast(spark, tmp_path):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    (tmp_path / "one.warc").write_bytes(record(b"x" * 100) * 8)
    with patch.multiple(
        "lentigo.llm.warc_reader",
        scratch_tables=lambda *_: nullcontext(materialize_spy),
        materialize=materialize_spy,
    ):
        assert read_warc(spark, str(tmp_path), 400).count() == 8
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_empty_table_and_non_empty_output_dir(spark, tmp_path):
    assert (
        write_warc(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")) == 0
    )
    assert read_warc(spark, str(tmp_path / "none")).collect() == []
    (tmp_path / "other").touch()
    assert read_warc(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(create_local_df(spark, [(1, "u", "h")], PAGE_SCHEMA), str(tmp_path))
