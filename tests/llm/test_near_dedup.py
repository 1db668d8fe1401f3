import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from lentigo.llm import near_dedup
from lentigo.llm.components import connected_components
from lentigo.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from lentigo.llm.odd_sketch import SimilarityConfig
from lentigo.llm.prefix_split import split_buckets
from lentigo.operators.frames import create_local_df
from lentigo.workspace import scratch_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    random_text,
    random_words,
    sorted_tuples,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = words(lower(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in docs_with_id], edges
    )
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    ]


def replace_random_words(rng: random.Random, original: list[str], n_edits: int) -> str:
    edit_positions = set(rng.sample(range(len(original)), n_edits))
    return " ".join(
        random_text(rng, 1) if i in edit_positions else word
        for i, word in enumerate(original)
    )


def make_edge_case_corpus() -> list[tuple]:
    """Generate variants near the similarity threshold, a long chain, texts sharing only a passage, and edge cases."""
    rng = random.Random(4)
    base, chain_words, passage, long_text_words = (
        random_words(rng, n) for n in (150, 500, 100, 60_000)
    )
    variants = [replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(120)]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 390, 13)]
    overlapping_texts = [
        " ".join(passage + random_words(rng, rng.randint(12, 60))) for _ in range(80)
    ]
    boundary_words = random_words(rng, 104)
    boundary_texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "ÉTÉ", "été"]
    texts = [
        *variants,
        *chain,
        *overlapping_texts,
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *[random_text(rng, 30)] * 40,
    ]
    texts += [
        " ".join(long_text_words),
        replace_random_words(rng, long_text_words, 500),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[0],
        rows[0],
        (None, variants[0]),
        (None, None),
        (rows[1][0], chain[0]),
    ]


@pytest.mark.parametrize("tile_load", [5_000, 500_000])
def test_matches_brute_force(spark, salted, tile_load):
    rows = make_edge_case_corpus()
    with patch("lentigo.llm.near_dedup.TILE_LOAD", tile_load):
        actual = find_near_duplicates(documents(spark, rows)).collect()
    assert sorted_tuples(actual) == sorted_tuples(reference_near_dedup(rows))


def test_templated_pages_avoid_all_pairs_comparison(spark):
    rng = random.Random(19)
    template = random_words(rng, 104)
    rows = [
        (i, " ".join(template + random_words(rng, rng.randint(12, 45))))
        for i in range(400)
    ]
    probe_counts, assign_tiles = [], near_dedup._seats

    def record_probe_count(members_df):
        probe_counts.append(members_df.where("probes").count())
        return assign_tiles(members_df)

    with patch.multiple(near_dedup, TILE_LOAD=10_000, _seats=record_probe_count):
        actual = find_near_duplicates(documents(spark, rows)).collect()
    assert sorted_tuples(actual) == sorted_tuples(reference_near_dedup(rows))
    assert sum(probe_counts) < len(rows)


def make_listing_pages(n_pages: int) -> list[tuple]:
    """Generate pages from one template plus 5 of 48 shared snippets, so they have almost no unique shingles."""
    rng = random.Random(23)
    template = random_text(rng, 260)
    snippets = [random_text(rng, 20) for _ in range(48)]
    return [(i, " ".join([template, *rng.sample(snippets, 5)])) for i in range(n_pages)]


def compute_components_by_matrix(rows: list[tuple]) -> dict:
    shingle_sets = [shingles(text) for _, text in rows]
    vocabulary = {}
    shingle_ids = [
        [vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingle_set]
        for shingle_set in shingle_sets
    ]
    matrix = np.zeros((len(rows), len(vocabulary)), np.float32)
    for row, indices in zip(matrix, shingle_ids, strict=True):
        row[indices] = 1
    sizes = matrix.sum(axis=1)
    edges = np.argwhere(7 * (matrix @ matrix.T) >= 3 * (sizes + sizes[:, None]))
    return reference_connected_components(range(len(rows)), edges.tolist())


def test_comparisons_grow_subquadratically_for_pages_with_shared_snippets(spark):
    comparison_counts = []
    assign_tiles = near_dedup._seats

    def record_comparison_count(members_df):
        n_pairs = count_if("as_probe") * count_if(~col("as_probe"))
        comparison_counts[-1] += (
            assign_tiles(members_df)
            .groupBy("bucket", "tile")
            .agg(n_pairs.alias("n"))
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )
        return assign_tiles(members_df)

    for rows in (make_listing_pages(1000), make_listing_pages(3000)):
        comparison_counts.append(0)
        with patch.object(near_dedup, "_seats", record_comparison_count):
            components_df = find_near_duplicates(documents(spark, rows)).select(
                "doc_id", "component_id"
            )
        assert dict(components_df.collect()) == compute_components_by_matrix(rows)
    assert comparison_counts[1] < 4.5 * comparison_counts[0]


@pytest.mark.parametrize("growth", [1.25, 1000])
def test_splitting_buckets_preserves_connected_components(spark, salted, growth):
    rng = random.Random(29)
    passages = [{(i, j) for j in range(rng.randint(1, 9))} for i in range(14)]
    shingle_sets = [
        set().union(*rng.sample(passages, rng.randint(1, 5)), [(-1, i)] * (i % 2))
        for i in range(250)
    ]
    members = [
        (7, i, i, len(shingle_set), len(shingle_set), i)
        for i, shingle_set in enumerate(shingle_sets)
    ]
    schema = "bucket long, id long, document long, n_shingles long, load long, component long"
    shingles_df = create_local_df(
        spark,
        [
            (i, hash(x))
            for i, shingle_set in enumerate(shingle_sets)
            for x in shingle_set
        ],
        "document long, shingle long",
    )
    split_overrides = {
        "FEW_PROBES": 2,
        "_MOVE_COST": 1,
        "_MAX_SPLITS": 3,
        "_TOLERATED_GROWTH": growth,
    }
    with patch.multiple("lentigo.llm.prefix_split", **split_overrides), scratch_tables(
        spark, "test"
    ) as store:
        split_rows = split_buckets(
            create_local_df(spark, members, schema), shingles_df, 75, store
        ).collect()

    def compute_components(pairs) -> dict:
        edges = [
            (a, b)
            for a, b in pairs
            if 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ]
        return reference_connected_components(range(len(shingle_sets)), edges)

    candidate_pairs = [
        (a.id, b.id)
        for a in split_rows
        if a.probes
        for b in split_rows
        if a.part == b.part
    ]
    assert compute_components(candidate_pairs) == compute_components(
        combinations(range(len(shingle_sets)), 2)
    )
    assert len(candidate_pairs) < len(shingle_sets) ** 2 / 8


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(random.Random(2), 100)
    docs_df = documents(
        spark,
        [(3, text), (3, text), (5, text + " more"), (4, None), (6, None), (None, text)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(deduplicated_df.select("doc_id", "_copy").collect()) == [
        (i, "extra") for i in (3, 4, 6, None)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng, config = random.Random(3), SimilarityConfig()
    errors = []
    for n_edits in [1, 3, 6, 10] * 15:
        base = random_words(rng, 400)
        texts = [" ".join(base), replace_random_words(rng, base, n_edits)]
        sketch_x, sketch_y = (
            np.frombuffer(s["sketch"].as_py(), np.uint8)
            for s in config.signatures(pa.array(texts))
        )
        x, y = map(shingles, texts)
        errors.append(
            config.estimate(np.bitwise_count(sketch_x ^ sketch_y).sum())
            - len(x & y) / len(x | y)
        )
    assert abs(np.mean(errors)) < 0.007
    assert np.std(errors) < 0.022
    assert 0.55 < config.least_estimate < 0.65


def test_connected_components_on_chain_star_and_random_graphs(spark, salted):
    rng = random.Random(5)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(1500, 1000 + i) for i in range(60)]
        + [(7, 7), (2, 1), (1, 2)]
    )
    edges += [(rng.randrange(2000, 2060), rng.randrange(2060, 2120)) for _ in range(60)]
    with scratch_tables(spark, "test") as store:
        actual = dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), store
            ).collect()
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
