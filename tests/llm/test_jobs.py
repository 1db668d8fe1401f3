"""Test the jobs on the sample corpus and on a copy with nulls, edge-case texts and duplicate pages."""

import runpy
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lentigo.llm import jobs, jobs_sql
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_table,
    index_by_key,
    group_rows,
    read_rows,
    run_jobs_concurrently,
    run_sql,
)

TABLES = ("documents", "pages", "benchmark", "embeddings")
SQL_BY_JOB = {
    jobs.line_dedup: jobs_sql.LINE_DEDUP,
    jobs.near_dedup: jobs_sql.NEAR_DEDUP,
    jobs.lm_scoring: jobs_sql.UNIGRAM_SCORES,
    jobs.warc_round_trip: jobs_sql.WARC_ROUND_TRIP,
    jobs.quality_rules: jobs_sql.QUALITY_MEASUREMENTS,
    jobs.decontamination: jobs_sql.DECONTAMINATION,
    jobs.periodic_runs: jobs_sql.PERIODIC_RUNS,
    jobs.embedding_dedup: jobs_sql.EMBEDDING_DEDUP,
}


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def corpus_dir(data_dir, tmp_path_factory) -> str:
    """Write the sample tables with extra synthetic rows to a temporary directory and return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    pages = read_rows(data_dir, "pages")
    vectors = [row["embedding"] for row in read_rows(data_dir, "embeddings")[:20]]
    extra_vectors = [
        None,
        [0.0] * 64,
        *([0.0] * n + vector[n:] for vector in vectors for n in (0, 4, 8)),
    ]
    extra_rows = {
        "documents": [
            {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": 10_000 + i, "html": html}
            for i, html in enumerate([pages[3]["html"], *EDGE_CASE_TEXTS] * 2)
        ],
        "benchmark": [
            {"item_id": 1000 + i, "text": text}
            for i, text in enumerate([None, "?", "Of, THE the"])
        ],
        "embeddings": [
            {"vec_id": 1000 + i, "embedding": vector}
            for i, vector in enumerate(extra_vectors)
        ],
    }
    for name in TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return run_jobs_concurrently(
        lambda job: job(spark, corpus_dir).toArrow(),
        [*SQL_BY_JOB, jobs.language_id, jobs.source_mixing],
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, corpus_dir, job):
    tables = {
        name: pq.read_table(Path(corpus_dir, f"{name}.parquet")) for name in TABLES
    }
    doc_ids = tables["documents"]["doc_id"].to_pylist()
    split = pa.table(
        {"doc_id": doc_ids, "held_out": [fold(doc_id, 7) == 2 for doc_id in doc_ids]}
    )
    expected = run_sql(corpus_dir, SQL_BY_JOB[job], split=split, **tables)
    assert_same_table(
        results[job].result().select(range(expected.num_columns)), expected
    )


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.substring_dedup], ids=lambda job: job.__name__
)
def test_recomputes_same_results_after_shuffle_output_loss(
    spark, tiny_dir, salted, job
):
    result_df = job(spark, tiny_dir)
    expected = sorted(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_job_runs_from_command_line(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "quality_rules", f"--data-dir={tiny_dir}", f"--output-dir={tmp_path}"],
    )
    runpy.run_module("lentigo.llm", run_name="__main__")
    assert {path.name for path in tmp_path.iterdir()} == {
        "ledger",
        "ablations",
        "result",
    }


def test_language_id_is_accurate_and_calibrated_on_held_out_documents(
    results, corpus_dir
):
    docs_by_id = index_by_key(read_rows(corpus_dir, "documents"), "doc_id")
    rows = results[jobs.language_id].result().to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(docs_by_id)
    assert all(row["held_out"] == (fold(row["doc_id"], 3) == 1) for row in rows)
    held_out = [
        row for row in rows if row["held_out"] and docs_by_id[row["doc_id"]]["lang"]
    ]
    accuracy = sum(
        row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"] for row in held_out
    ) / len(held_out)
    assert accuracy > 0.96
    assert sum(row["score"] for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.03
    )


def test_quality_policy_agrees_with_labels(results, data_dir):
    results_by_id = index_by_key(results[jobs.quality_rules].result(), "doc_id")
    labelled_rows = [
        label | results_by_id[label["doc_id"]]
        for label in read_rows(data_dir, "labels")
    ]
    by_quality = group_rows(
        [row for row in labelled_rows if not row["base_failed"]], "quality"
    )
    retention_rate = {
        quality: sum(row["kept"] for row in rows) / len(rows)
        for quality, rows in by_quality.items()
    }
    assert retention_rate[1] > 0.95
    assert retention_rate[0] < 0.35


def test_bits_per_byte_is_lower_on_training_than_held_out_texts(results):
    rows = [
        row
        for row in results[jobs.lm_scoring].result().to_pylist()
        if row["n_tokens"] > 100
    ]
    mean_bits = {
        held_out: sum(r["bits_per_byte"] for r in group) / len(group)
        for held_out, group in group_rows(rows, "held_out").items()
    }
    assert 1 < mean_bits[False] < mean_bits[True] < 3.5


def test_mixture_samples_half_the_tokens_with_temperature_scaled_language_shares(
    results,
):
    by_language = group_rows(
        [
            row
            for row in results[jobs.source_mixing].result().to_pylist()
            if row["lang"]
        ],
        "lang",
    )
    token_counts = {
        lang: sum(row["n_tokens"] for row in rows) for lang, rows in by_language.items()
    }
    for lang, rows in by_language.items():
        target = (
            sum(token_counts.values())
            / 2
            * token_counts[lang] ** 0.7
            / sum(n**0.7 for n in token_counts.values())
        )
        assert sum(
            row["n_tokens"] * row["probability"] for row in rows
        ) == pytest.approx(target, rel=0.02)
