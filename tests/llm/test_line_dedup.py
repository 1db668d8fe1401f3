import random
from collections import defaultdict

import pytest

from lentigo.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    random_text,
    sorted_tuples,
)


def reference_line_dedup(
    rows: list[tuple], min_documents: int, min_length: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(docs_by_line[normalize(line)]) < min_documents
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize(("min_documents", "min_length"), [(3, 1), (10, 5)])
def test_matches_brute_force_on_edge_cases(spark, salted, min_documents, min_length):
    rng = random.Random(1)
    shared_lines = [
        "Cookie notice",
        " cookie NOTICE\t\r",
        "ÉTÉ",
        "été",
        "ok",
        "",
        "  ",
        " ",
    ]
    texts = [
        "\n".join(rng.choice([*shared_lines, random_text(rng, 3)]) for _ in range(4))
        for _ in range(40)
    ]
    long_text = "\n".join(f"line {i}\ncookie notice" for i in range(30_000))
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, long_text, "only here\n" * 12]))
    rows += [(100, "twice\nok")] * 12 + [
        (None, "cookie notice\nno id"),
        (None, "other"),
        (0, "same id\nok"),
    ]
    result_df = drop_duplicate_lines(documents(spark, rows), min_documents, min_length)
    actual = result_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_line_dedup(rows, min_documents, min_length)
    )
    assert result_df.select(
        "_value", "_KEY", "_found", "`a.b`"
    ).distinct().collect() == [("extra",) * 4]


def test_document_count_threshold_is_inclusive(spark):
    rows = [(i, "in ten\nin nine" if i else "in ten") for i in range(10)]
    texts = {
        row.doc_id: row.text
        for row in drop_duplicate_lines(documents(spark, rows)).collect()
    }
    assert texts == {0: ""} | dict.fromkeys(range(1, 10), "in nine")


def test_empty_table(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
