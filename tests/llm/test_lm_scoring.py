import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from lentigo.llm.lm_scoring import score_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower, random_text, words
from tests.support import assert_same_rows

END_SYMBOL = 255


class ReferencePPMModel:
    """Byte-level prediction by partial matching (PPM) with escape method C and exclusion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, byte in (event for text in texts for event in self.events(text)):
            for depth in range(order + 1):
                self.followers[context[order - depth :]][byte] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = (
            bytes([END_SYMBOL] * self.order)
            + lower(text).encode()
            + bytes([END_SYMBOL])
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        excluded, escape_prob = set(), 1.0
        for depth in range(self.order, -1, -1):
            if counts := self.followers.get(context[self.order - depth :]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def reference_lm_scores(rows: list[tuple], is_train, order: int) -> list[dict]:
    train_texts = [text for doc_id, text in rows if is_train(doc_id)]
    model = ReferencePPMModel(train_texts, order)
    counts = Counter(t for text in train_texts for t in [*words(lower(text)), None])
    results = []
    for doc_id, text in rows:
        tokens, score = [*words(lower(text)), None], model.score(text)
        results.append(
            {
                "doc_id": doc_id,
                "held_out": not is_train(doc_id),
                "n_tokens": len(tokens),
                "n_known": sum(token in counts for token in tokens),
                "train_tokens": counts.total(),
                "base_score": sum(math.log10(counts[token] + 1) for token in tokens)
                - len(tokens) * math.log10(counts.total() + len(counts) + 1),
                "score": score,
                "bits_per_byte": -score / math.log10(2) / len(model.events(text)),
            }
        )
    return results


@pytest.mark.parametrize(("order", "max_head"), [(4, 1 << 22), (2, 300), (0, 1)])
def test_matches_reference_model_regardless_of_broadcast_limit(spark, order, max_head):
    rng = random.Random(7)
    syllables = ["ta", "Ko", "mi", "é", " ", " ", "\n"]
    texts = ["".join(rng.choices(syllables, k=60)) for _ in range(30)] + [
        random_text(rng, 20) for _ in range(9)
    ]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS * 2, "".join(rng.choices(syllables, k=700_000))]
        )
    )
    rows += [rows[1], (None, "unseen ¿bytes?")]
    with patch("lentigo.llm.token_tables.MAX_HEAD", max_head):
        scores_df = score_documents(
            documents(spark, rows), col("doc_id") % 3 != 0, order
        )
    assert_same_rows(
        scores_df,
        reference_lm_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
        ),
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePPMModel(["abracadabra", "cadabra abra"], 3)
    for context in (b"abr", b"zra", b"zzz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), lit(False), order=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_documents(documents(spark, []), order=1).collect() == []
