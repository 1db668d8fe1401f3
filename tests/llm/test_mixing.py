import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from lentigo.llm.mixing import Margin, plan_mixture
from lentigo.operators.frames import create_local_df
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
SHARES = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {0: 1, 1: 1},
}
MARGINS = [Margin(column, shares) for column, shares in SHARES.items()]


def corpus(n_docs: int = 6000) -> list[tuple]:
    """Generate rows skewed towards one source, with language and topic correlated with the source."""
    rng, rows = random.Random(12), []
    for doc_id in range(n_docs):
        source = rng.choices(["web", "books", None, "unwanted"], [6, 2, 2, 1])[0]
        lang = rng.choices(["en", "de"], [8 if source == "web" else 2, 2])[0]
        topic = int(rng.random() < (0.3 if lang == "en" else 0.6))
        rows.append((doc_id, source, lang, topic, rng.randint(1, 99)))
    return rows


def reference_raking_weights(rows: list[tuple], token_share: float) -> np.ndarray:
    token_counts = np.array([row[-1] for row in rows])
    weights = np.array([token_share * (row[1] != "unwanted") for row in rows])
    for _ in range(50):
        for column_index, shares in enumerate(SHARES.values(), 1):
            for level, share in shares.items():
                mask = np.array([row[column_index] == level for row in rows])
                target = token_share * token_counts.sum() * share / sum(shares.values())
                weights[mask] *= target / (weights * token_counts)[mask].sum()
    return weights


@pytest.mark.parametrize("max_compact_cells", [1000, 0])
def test_probabilities_match_reference_raking_and_sample_meets_targets(
    spark, salted, max_compact_cells
):
    rows = corpus()
    with patch("lentigo.llm.mixing.MAX_COMPACT_CELLS", max_compact_cells):
        plan_rows = sorted(
            plan_mixture(
                add_conflicting_columns(create_local_df(spark, rows, SCHEMA)),
                MARGINS,
                0.3,
            ).collect()
        )
    assert [row.probability for row in plan_rows] == pytest.approx(
        reference_raking_weights(rows, 0.3), rel=0.005
    )
    token_budget = 0.3 * sum(row.n_tokens for row in plan_rows)
    for column, shares in SHARES.items():
        sampled_tokens = Counter()
        for row in plan_rows:
            sampled_tokens[row[column]] += row.n_tokens * row.sampled
        targets = {
            level: token_budget * share / sum(shares.values())
            for level, share in shares.items()
        }
        assert +sampled_tokens == pytest.approx(targets, rel=0.12)


def test_undersized_level_is_fully_sampled_with_warning(spark, caplog):
    rows = [(i, "large" if i else "small", "en", 0, 10) for i in range(100)]
    plan_df = plan_mixture(
        create_local_df(spark, rows, SCHEMA), [Margin("source", exponent=0)]
    )
    assert dict(plan_df.select("source", "probability").collect()) == pytest.approx(
        {"small": 1, "large": 25 / 99}
    )
    assert "misses a target" in caplog.text


def test_handles_edge_case_rows_and_repartitioning(spark):
    edge_case_rows = [
        (None, None, None, None, None),
        (1, "web", "en", 0, 0),
        (2, "web", "en", 0, -5),
    ]
    docs_df = create_local_df(
        spark, [*corpus(200), *edge_case_rows, *[(None, "web", "en", 0, 7)] * 9], SCHEMA
    )
    margins = [Margin("source", exponent=0.5), Margin("topic")]
    baseline, repartitioned = (
        Counter(plan_mixture(df, margins).collect())
        for df in (docs_df, docs_df.repartition(7))
    )
    assert baseline == repartitioned
    assert {
        (row.probability, row.sampled) for row in baseline if (row.n_tokens or 0) <= 0
    } == {(0, False)}
    assert max(baseline.values()) == 9


def test_nested_margin_splits_parent_targets(spark):
    rows = [
        (i, "web", lang, topic, 100)
        for i, (lang, topic) in enumerate([("en", 0), ("en", 1), (None, 0)])
    ]
    margins = [
        Margin("lang", {"en": 4, None: 1}),
        Margin("topic", {0: 3, 1: 1}, within="lang"),
    ]
    docs_df = create_local_df(spark, rows, SCHEMA)
    plan_df = plan_mixture(docs_df, margins, 1 / 3).select("doc_id", "probability")
    assert dict(plan_df.collect()) == pytest.approx({0: 0.6, 1: 0.2, 2: 0.2})
    with pytest.raises(ValueError, match="earlier"):
        plan_mixture(docs_df, margins[::-1])


def test_nested_temperature_scaled_target_is_capped_at_available_tokens(spark, caplog):
    docs_df = create_local_df(
        spark, [(i, "web", "en", i, n) for i, n in enumerate([2, 99, 99])], SCHEMA
    )
    plan_df = plan_mixture(
        docs_df, [Margin("lang"), Margin("topic", exponent=0, within="lang")]
    )
    assert dict(plan_df.select("doc_id", "probability").collect()) == pytest.approx(
        {0: 1, 1: 49 / 99, 2: 49 / 99}
    )
    assert "misses a target" not in caplog.text


def test_empty_table(spark):
    assert plan_mixture(create_local_df(spark, [], SCHEMA), MARGINS).collect() == []
