import random
from collections import Counter, defaultdict

import pytest

from lentigo.llm.jobs import TEMPERED_MARGINS
from lentigo.llm.mixing import plan_mixture, add_tokens_and_topic
from lentigo.llm.topics import ClusteringConfig
from lentigo.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    add_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, subject int"


def make_synthetic_topic_corpus() -> list[tuple]:
    """Build a corpus of synthetic languages with four subjects each. Only 25% of a text's words are subject-specific."""
    rng, rows = random.Random(31), []
    for lang, n_texts in (("en", 900), (None, 600)):
        common_vocab, subject_vocabs = random_words(rng, 2000), [
            random_words(rng, 60) for _ in range(4)
        ]
        frequencies = [1 / rank for rank in range(1, len(common_vocab) + 1)]
        for _ in range(n_texts):
            subject = rng.choices(range(4), [4, 3, 2, 2])[0]
            text = " ".join(
                rng.choices(common_vocab, frequencies, k=60)
                + rng.choices(subject_vocabs[subject], k=20)
            )
            rows.append(
                (
                    len(rows),
                    text,
                    lang,
                    rng.choices(["web", "books"], [3, 1 + subject])[0],
                    subject,
                )
            )
    return rows


def apply_temperature(token_counts: Counter, exponent: float, total: float) -> dict:
    return {
        level: total * n**exponent / sum(m**exponent for m in token_counts.values())
        for level, n in token_counts.items()
    }


def test_recovers_true_subjects_and_matches_all_three_marginals(spark):
    docs_df = add_tokens_and_topic(
        add_conflicting_columns(
            create_local_df(spark, make_synthetic_topic_corpus(), SCHEMA)
        )
    )
    mixture_rows = plan_mixture(docs_df, TEMPERED_MARGINS, 0.2).collect()
    subject_counts, token_counts, expected_tokens = (
        defaultdict(Counter) for _ in range(3)
    )
    for row in mixture_rows:
        subject_counts[row.lang, row.topic][row.subject] += 1
        for margin, level in (
            ("source", row.source),
            ("lang", row.lang),
            (row.lang, row.topic),
        ):
            token_counts[margin][level] += row.n_tokens
            expected_tokens[margin][level] += row.n_tokens * row.probability
    # Random topic assignment would give a cluster purity of 0.37.
    assert sum(max(counts.values()) for counts in subject_counts.values()) > 0.9 * len(
        mixture_rows
    )
    budget = 0.2 * token_counts["lang"].total()
    assert expected_tokens["source"] == pytest.approx(
        apply_temperature(token_counts["source"], 0.5, budget), rel=0.005
    )
    for lang, target in apply_temperature(token_counts["lang"], 0.7, budget).items():
        assert expected_tokens[lang] == pytest.approx(
            apply_temperature(token_counts[lang], 0.7, target), rel=0.005
        )


def test_handles_edge_case_duplicate_and_long_texts(spark):
    long_text = random_text(random.Random(13), 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (21, long_text.upper()),
        (None, long_text),
    ]
    rows += [
        (22, "(well-known) 12 -- a\x0bİÉÉ,\u00a0x 3d"),
        (23, "a" + "!" * 200_000 + " " + "?" * 200_000),
    ]
    docs_df = documents(spark, rows)
    actual = add_tokens_and_topic(
        docs_df, ClusteringConfig(n_topics=2, n_terms=1 << 18, rounds=1), lang_col=None
    )
    assert actual.columns == [*docs_df.columns, "n_tokens", "topic"]
    actual = actual.select("doc_id", "n_tokens", "topic").collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, len(words(text))) for doc_id, text in rows
    )
    assert {row.topic for row in actual if row.n_tokens == 50_000} in ({0}, {1})
    assert {row.topic for row in actual if row.n_tokens < 2} == {None}


def test_empty_table(spark):
    assert (
        add_tokens_and_topic(
            create_local_df(spark, [], SCHEMA), ClusteringConfig(rounds=1)
        ).collect()
        == []
    )


def test_config_rejects_oversized_model():
    with pytest.raises(ValueError, match="at most"):
        ClusteringConfig(n_topics=1000, n_terms=1 << 20)
