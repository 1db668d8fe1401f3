import random
import re
from collections import defaultdict
from unittest.mock import patch

import pytest

from lentigo.llm.decontamination import drop_contaminated, find_contamination
from lentigo.llm.joins import join_salted
from lentigo.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    random_text,
    sorted_tuples,
    add_conflicting_columns,
)


def tokens(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text)))


def reference_decontamination(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokens(text)) - window + 1, bool(tokens(text)))):
            item_ids_by_ngram[tokens(text)[start : start + window]].add(item_id)
    results = []
    for doc_id, text in rows:
        doc_tokens = tokens(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    doc_tokens[start : start + length]
                ):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(doc_tokens),
                len(hit_positions),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return results


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Generate synthetic documents and benchmark items."""
    rng = random.Random(11)
    passages = [random_text(rng, 25) for _ in range(3)]
    repetitive = [" ".join(rng.choices("ab", k=n)) for n in [14] * 3 + [200] * 10]
    items = [
        *enumerate(passages, 8),
        (11, passages[0]),
        (11, passages[0]),
        (None, random_text(rng, 12)),
        (12, None),
        (13, "?!"),
    ]
    items += [
        (20, "Zebra"),
        (21, "two words"),
        (22, "ÉCOLE des trois"),
        (23, "a b c d e f g h i"),
    ]
    items += enumerate(repetitive[:3], 30)
    excerpts = [
        " ".join(passages[i % 3].split()[i : i + n])
        for i, n in enumerate([9, 10, 11, 25, 10, 9])
    ]
    texts = [
        f"{random_text(rng, i % 3)} {excerpt.upper().replace(' ', ', ')}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        " ".join(passages),
        items[5][1],
        "zebra-ZEBRA zebras",
        "Two_words",
        "École des trois",
        "école des trois",
    ]
    texts += [
        "a b c d e f g h",
        "b c d e f g h i",
        *repetitive[3:],
        *EDGE_CASE_TEXTS,
        f"{random_text(rng, 80_000)} {passages[1]}",
    ]
    rows = list(enumerate(texts))
    return [*rows, rows[1], (None, passages[2]), (1, "the same id, but clean")], items


def benchmark(spark, items):
    return add_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(10, 1 << 20), (10, 0), (2, 1 << 20)]
)
def test_matches_brute_force(spark, salted, window, broadcast_bytes):
    rows, items = corpus()
    with patch("lentigo.llm.decontamination.MAX_BROADCAST_BYTES", broadcast_bytes):
        actual = find_contamination(
            documents(spark, rows), benchmark(spark, items), window
        )
    actual = actual.select(
        "doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated"
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_decontamination(rows, items, window)
    )


def test_skewed_passage_uses_salted_joins_when_benchmark_exceeds_broadcast_limit(
    spark, salted
):
    rng = random.Random(12)
    passage = random_text(rng, 12)
    items = [(1, passage), (2, random_text(rng, 12))]
    rows = [(i, f"{random_text(rng, 5)} {passage if i % 4 else ''}") for i in range(80)]
    with (
        patch("lentigo.llm.decontamination.MAX_BROADCAST_BYTES", 0),
        patch("lentigo.llm.decontamination.join_salted", wraps=join_salted) as join_spy,
    ):
        actual = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert [call.args[2] for call in join_spy.call_args_list] == ["shingle", "window"]
    actual = actual.select(
        "doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated"
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_decontamination(rows, items, 10)
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    rows, items = corpus()
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    expected = [
        row
        for row, result in zip(
            rows, reference_decontamination(rows, items, 10), strict=True
        )
        if not result[-1]
    ]
    assert clean_df.columns == docs_df.columns
    assert sorted_tuples(clean_df.select("doc_id", "text").collect()) == sorted_tuples(
        expected
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "text")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "some text")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
