"""Document scoring with language models trained on the corpus, for ranking or filtering by perplexity."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from lentigo.llm import ppm
from lentigo.llm.batches import word_hashes
from lentigo.llm.expressions import text_or_empty
from lentigo.llm.token_tables import count_tokens, compute_head_sums, compute_tail_sums
from lentigo.workspace import (
    materialize,
    release_shuffles,
    scratch_tables,
    ship_package,
)

# Words are never empty, so the hash of the empty string is safe to use as the end-of-sequence (EOS) token.
_EOS_TOKEN = xxhash.xxh3_64_intdigest(b"")


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    order: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true (all rows by default) and score each document's full text.

    Returns one row per input row, with:

    - the id, and ``held_out``, which is true if the row was not used for training;
    - ``n_tokens``, the word count plus one EOS token; ``n_known``, the number of those seen in training;
      ``train_tokens``, the total training token count; and ``base_score``, the log10 probability under
      a word unigram model with Laplace smoothing;
    - ``score``, the log10 probability of the bytes and EOS under a PPM model with contexts of up to
      ``order`` bytes, and ``bits_per_byte``, the equivalent code length per encoded symbol.

    Both models lowercase A-Z and use all training rows without pruning. Words are identified by 64-bit
    hashes. Null text is treated as empty, so only EOS is scored. Duplicate rows are each counted and
    get equal scores. Ids may be null; other columns are ignored. With no training rows, the byte
    distribution is uniform and ``base_score`` is 0. Empty input produces empty output.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {ppm.MAX_ORDER}")
    spark = docs.sparkSession
    ship_package(spark)
    is_train = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts = docs.select(
        col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        is_train.alias("learn"),
    )
    extract_ngrams = partial(ppm.byte_grams, order)
    with scratch_tables(spark, "lm-scoring") as store:
        unigram_table, train_tokens = _fit_laplace_unigrams(
            store(count_tokens(texts, _tokenize_words))
        )
        ngram_table = store(
            ppm.add_ngram_log_probabilities(
                store(count_tokens(texts, extract_ngrams)), order, store
            )
        )
        release_shuffles(spark)
        with_head_sums = texts.withColumns(
            {
                "row": monotonically_increasing_id(),
                "words": compute_head_sums(col("text"), _tokenize_words, unigram_table),
                "grams": compute_head_sums(col("text"), extract_ngrams, ngram_table),
            }
        )
        head_sums = store(with_head_sums.drop("text"))
        all_sums = head_sums.join(
            _aggregate_tail_scores(head_sums, "words", unigram_table), "row", "left"
        )
        all_sums = all_sums.join(
            _aggregate_tail_scores(head_sums, "grams", ngram_table), "row", "left"
        )
        scores = all_sums.select(
            col("id").alias(id_col),
            (~col("learn")).alias("held_out"),
            col("words.n_tokens"),
            _sum_head_and_tail("words", "n_known").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            _sum_head_and_tail("words", "value").alias("base_score"),
            _sum_head_and_tail("grams", "value").alias("score"),
            (
                -_sum_head_and_tail("grams", "value")
                / math.log10(2)
                / col("grams.n_tokens")
            ).alias("bits_per_byte"),
        )
        return materialize(scores)


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = word_hashes(texts)
    return np.insert(hashes, np.cumsum(counts), _EOS_TOKEN).view(np.int64), counts + 1


def _fit_laplace_unigrams(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each word's log10 probability as ``value``, and the training token count. Unseen words share one vocabulary entry."""
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n"), lit(0)), count_if(col("n") > 0)
    ).first()
    return (
        counts.withColumn(
            "value", log10((col("n") + 1) / (total_tokens + vocab_size + 1))
        ),
        total_tokens,
    )


def _aggregate_tail_scores(
    head_sums: DataFrame, model_col: str, token_table: DataFrame
) -> DataFrame:
    tail_sums = compute_tail_sums(
        head_sums.select("row", f"{model_col}.tail"), token_table
    )
    return tail_sums.select(
        "row", struct("n_known", "value").alias(f"{model_col}_tail")
    )


def _sum_head_and_tail(model_col: str, field: str) -> Column:
    return col(f"{model_col}.{field}") + coalesce(f"{model_col}_tail.{field}", lit(0))
