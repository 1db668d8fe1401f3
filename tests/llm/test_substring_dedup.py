import hashlib
import random
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lentigo.llm import jobs, suffix_sort
from lentigo.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, sorted_tuples
from tests.support import read_rows


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                int(duplicate_mask.sum()),
                list(zip(span_bounds[::2], span_bounds[1::2])),
                retained_bytes,
            )
        )
    return results


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus with passages near the length threshold, periodic and two-letter texts, and edge-case rows."""
    rng = random.Random(6)
    source = random_text(rng, 400) + "é😀" * 20
    common_phrase = random_text(rng, 6)
    long_text = random_text(rng, 30_000)

    def sample_passage() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 49, 50, 51, 80, 200])]

    texts = [
        source,
        *(
            "".join(
                sample_passage() + random_text(rng, rng.randint(0, 3)) for _ in range(4)
            )
            for _ in range(60)
        ),
    ]
    texts += [
        f"{random_text(rng, 2)} x {common_phrase} {rng.choice(['and so on and on', 'no'])} {i}"
        for i in range(60)
    ]
    texts += ["".join(rng.choices("ab", [15, 1], k=300)) for _ in range(15)]
    texts += [
        "a" * 3000,
        "a" * 50,
        "a" * 49,
        "ab" * 500,
        "ba" * 40,
        source[:25],
        source[25:50],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        f"{random_text(rng, 20)} " * 5,
        source[:90] * 3,
        long_text,
        long_text[70_000:150_000],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[0], (None, source), (rows[1][0], source[:300])]


@pytest.mark.parametrize(
    ("window", "block_bytes", "hot_count", "fan_out"),
    [
        (50, 4 << 20, 20_000, 1024),
        (50, 2000, 5, 1024),
        (12, 5000, 50, 1024),
        (50, 2000, 5, 4),
    ],
)
def test_matches_reference(spark, window, block_bytes, hot_count, fan_out):
    rows = make_edge_case_corpus()
    limits = {
        "BLOCK_BYTES": block_bytes,
        "HOT_ANCHOR_COUNT": hot_count,
        "FAN_OUT": fan_out,
    }
    with patch.multiple("lentigo.llm.substring_dedup", **limits):
        result = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        reference_substring_dedup(rows, window)
    )


def test_job_matches_reference_on_sample_corpus(spark, tiny_dir, mounted_workspace):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_substring_dedup(rows, 50)
    ]
    assert any(row[2] for row in expected)
    assert sorted_tuples(
        jobs.substring_dedup(spark, tiny_dir).collect()
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_texts(spark, rows):
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted_tuples(actual) == [(doc_id, 0, 0, [], b"") for doc_id, _ in rows]


def assert_sorted_into_classes(matrix: np.ndarray, depth: int, n_groups: int) -> None:
    row_indices, col_indices = (
        axis.ravel() for axis in np.indices((len(matrix), matrix.shape[1] - depth + 1))
    )
    groups = np.arange(len(row_indices)) * n_groups // len(row_indices)
    order, classes = suffix_sort.equal_suffix_classes(
        matrix, row_indices, col_indices, depth, groups
    )
    keys = [
        (group, matrix[r, c : c + depth].tobytes())
        for group, r, c in zip(groups, row_indices, col_indices, strict=True)
    ]
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert classes.tolist() == [
        class_id
        for class_id, (_, members) in enumerate(groupby(sorted(keys)))
        for _ in members
    ]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 1000), st.integers(1, 30), st.integers(1, 20), st.integers(1, 7))
def test_suffix_sort_matches_bytewise_sort(seed, n_rows, depth, n_groups):
    matrix = np.random.default_rng(seed).choice(
        np.array([0, 0, 0, 0, 1, 255], np.uint8), (n_rows, 24)
    )
    assert_sorted_into_classes(matrix, depth, n_groups)


def test_suffix_sort_detects_hash_collisions_and_retries():
    matrix = np.random.default_rng(0).integers(0, 2, (40, 24), dtype=np.uint8)
    # With base 1 the hash is the sum of the bytes, so all permutations of the same bytes collide.
    with patch.object(suffix_sort, "BASES", (1, *suffix_sort.BASES)):
        assert_sorted_into_classes(matrix, 8, 2)
    with patch.object(suffix_sort, "BASES", (1,)), pytest.raises(
        RuntimeError, match="collide"
    ):
        assert_sorted_into_classes(matrix, 8, 2)
