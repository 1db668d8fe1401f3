"""Test periodic run detection against a brute-force search over all periods and positions. All texts are synthetic."""

import random

import numpy as np
import pytest

from lentigo.llm import periodic_runs
from lentigo.llm.periodic_runs import (
    find_periodic_runs,
    find_runs_in_sequence,
    summarize_runs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, words


def reference_periodic_runs(
    sequence: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    min_period_by_span = {}
    for period in range(1, len(sequence) // 2 + 1):
        start = 0
        for end in range(len(sequence) - period + 1):
            if end + period == len(sequence) or sequence[end] != sequence[end + period]:
                if end + period - start >= max(min_length, 2 * period):
                    min_period_by_span.setdefault((start, end + period - start), period)
                start = end + 1
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def make_nested_repeats(rng: random.Random, alphabet_size: int) -> list[int]:
    sequence = []
    while len(sequence) < 150:
        sequence += rng.choices(range(alphabet_size), k=rng.randint(0, 6))
        pattern = sequence[
            -rng.choice([1, 2, 3, 5, 6, 7, 11, 12, 13, 23, 24, 25, 50, 100]) :
        ]
        sequence += (pattern * 15)[
            : rng.choice([len(pattern) - 1, len(pattern), 2 * len(pattern) + 1, 11])
        ]
    return sequence


@pytest.mark.parametrize("min_length", [2, 5, 12, 31])
def test_runs_match_brute_force(min_length):
    rng = random.Random(min_length)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    edge_cases = [[], [1], [1] * 11, [1] * 12, [1] * 70 + [2] + [1] * 90, fibonacci[-1]]
    for sequence in edge_cases + [make_nested_repeats(rng, n) for n in (2, 3, 40) * 40]:
        assert find_runs_in_sequence(
            np.array(sequence, np.int64), min_length
        ) == reference_periodic_runs(sequence, min_length)


def test_single_word_run_is_extended_only_once(monkeypatch):
    original_extend, calls = periodic_runs._extend, []
    monkeypatch.setattr(
        periodic_runs,
        "_extend",
        lambda *args: calls.append(args[1:]) or original_extend(*args),
    )
    assert find_runs_in_sequence(np.zeros(60_000, np.int64)) == [(0, 60_000, 1)]
    assert calls == [(0, 1)]


def test_collapses_runs_independently_per_document(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "\n\t".join(f"é{symbol}" for symbol in make_nested_repeats(rng, 3))
        for _ in range(20)
    ]
    boundary_texts = ["a b c d e f"] * 8 + ["A a " * 3 + "a A " * 3, " x y " * 7]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, *repetitive_texts]),
        (None, "z " * 12),
        (None, "z " * 12),
    ]
    actual = find_periodic_runs(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        tokens = words(row.text)
        runs = reference_periodic_runs(tokens)
        retained_words = [
            word
            for i, word in enumerate(tokens)
            if not any(
                start + period <= i < start + length for start, length, period in runs
            )
        ]
        assert (row.n_words, row.runs, row.collapsed, row["_found"]) == (
            len(tokens),
            runs,
            " ".join(retained_words),
            "extra",
        )


def test_scans_long_text_in_full_and_reports_first_longest_run(spark):
    prefix = random_text(random.Random(1), 100_000)
    pattern = random_text(random.Random(2), 70_000)
    texts = {
        1: f"{prefix} {pattern} {pattern} {pattern}",
        2: "a b c d e " * 3 + "x " + "f g h " * 5,
        3: "no loop",
    }
    runs_df = find_periodic_runs(documents(spark, texts.items()))
    summary = {row.doc_id: row[1:6] for row in summarize_runs(runs_df).collect()}
    assert summary == {
        1: (1, 100_000, 210_000, 70_000, 3000),
        2: (2, 0, 15, 5, 3000),
        3: (0, None, None, None, None),
    }
    assert summarize_runs(find_periodic_runs(documents(spark, []))).collect() == []
