"""Language identification: sparse softmax regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded sample
by follow-the-regularised-leader (FTRL; McMahan et al., 2013) with L1 and L2 penalties. Probabilities
are calibrated by temperature scaling on a held-out part of the sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from lentigo.functions.draws import random_bits, random_fraction
from lentigo.llm.batches import (
    MAX_CHUNK_ROWS,
    list_array,
    iter_text_chunks,
    runs,
    unique_counts,
    text_udf,
    utf8_bytes,
)
from lentigo.llm.expressions import text_or_empty, add_derived_columns
from lentigo.operators.frames import collect_bounded
from lentigo.workspace import materialize, ship_package

UNDETERMINED = "und"
# The model is broadcast and takes 1 MB per language.
MAX_LANGUAGES = 256
NGRAM_ORDER = 4

_HASH_BITS = 18
_N_FEATURES = 1 << _HASH_BITS
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``texts_per_language`` distinct, untruncated texts are sampled per language, and every fifth
    is held out for temperature calibration. The per-coordinate learning rate is
    ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    texts_per_language: int = 1_000
    epochs: int = 3
    batch_size: int = 8
    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.batch_size <= MAX_CHUNK_ROWS:
            raise ValueError(f"batch_size must lie between 1 and {MAX_CHUNK_ROWS}")


@dataclass(frozen=True)
class _SparseVectors:
    """A CSR-style sparse matrix with no empty rows: row offsets and lengths, feature indices and values."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights`` (one row per language), returning one column per language."""
        return np.column_stack(
            [
                np.add.reduceat(row[self.features] * self.values, self.starts)
                for row in weights
            ]
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per language and a column per hashed n-gram."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: pa.Array) -> _SparseVectors:
        """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
        rows, features, counts = _ngram_counts(texts)
        starts, lengths = runs(rows)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf[features]
        norms = np.sqrt(np.add.reduceat(values * values, starts))
        return _SparseVectors(
            starts, lengths, features, values / np.repeat(norms, lengths)
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits, with one row per text and one column per language."""
        return (
            self.vectors(texts).times(self.weights).astype(np.float64)
            / self.temperature
        )


def fit_language_model(
    docs: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a classifier on labelled rows whose text contains a letter. Other rows and columns are ignored.

    Sampling uses a hash of the text, so the sample is deduplicated and the model is independent of
    partitioning and row order. If there are no valid rows, the returned model has no languages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select(
        col(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.where(col("label").isNotNull() & _has_letter(col("text")))
    languages, sample = _sample_per_language(labelled, training)
    weights = np.zeros((len(languages), _N_FEATURES), np.float32)
    if not languages:
        return LanguageModel(languages, np.ones(_N_FEATURES, np.float32), weights)
    model = LanguageModel(languages, _inverse_document_frequencies(labelled), weights)
    is_held_out = col("rank") % _CALIBRATION_INTERVAL == 0
    model = replace(
        model, weights=_fit_weights(sample.where(~is_held_out), model, training)
    )
    return replace(
        model, temperature=_fit_temperature(sample.where(is_held_out), model)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, predicted from each row's full text only.

    Texts that are null or contain no letter get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. All rows are kept, and no shuffle is needed.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict = text_udf(
        docs.sparkSession,
        partial(_predict, broadcast_model),
        "language string, score double",
    )
    undetermined = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    prediction = when(
        _has_letter(text_or_empty(text_col)), predict(text_or_empty(text_col))
    ).otherwise(undetermined)
    return add_derived_columns(
        docs,
        prediction,
        lambda pred: {"lang_pred": pred["language"], "score": pred["score"]},
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Run ``identify_languages`` and keep the rows that contain a letter and score at least ``min_score``.

    If the model has no languages, the threshold is ignored and only texts without a letter are dropped.
    """
    meets_threshold = col("score") >= (min_score if model.languages else 0.0)
    return identify_languages(
        docs.where(_has_letter(text_or_empty(text_col))), model, text_col
    ).where(meets_threshold)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, hashed n-grams and counts, ordered by row. Texts are lowercased and padded with spaces."""
    padded = [f" {raw.decode(errors='replace').lower()} " for raw in utf8_bytes(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _HASH_BITS,
        [len(text) for text in padded],
    )
    keys = []
    hashes = np.ones(len(code_points), np.uint32)
    for offset in range(min(NGRAM_ORDER, len(code_points))):
        n = len(code_points) - offset
        hashes = ((hashes[:n] ^ (hashes[:n] >> 15)) + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys.append((rows[:n] | hashes >> (32 - _HASH_BITS))[rows[:n] == rows[offset:]])
    unique_keys, counts = unique_counts(np.concatenate(keys))
    return (
        unique_keys >> _HASH_BITS,
        (unique_keys & (_N_FEATURES - 1)).astype(np.intp),
        counts,
    )


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all labelled texts. An extra slot after the features holds the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in iter_text_chunks(batch["text"]):
                counts += np.bincount(_ngram_counts(chunk)[1], minlength=len(counts))
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_FEATURES + 1)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, training: TrainingConfig
) -> tuple[tuple[str, ...], DataFrame | None]:
    """Return the sorted languages and a bottom-k hash sample of each, as (language index, text, rank) rows."""
    hashed = labelled.withColumn(
        "draw", random_fraction("language sample", training.seed, "text")
    )
    distinct_counts = hashed.groupBy("label").agg(approx_count_distinct("draw"))
    sizes = dict(sorted(collect_bounded(distinct_counts, MAX_LANGUAGES, "languages")))
    if not sizes:
        return (), None
    # Prefilter to about twice the sample size, so the cost of ranking does not grow with a language's size.
    fractions = lit(
        [2 * training.texts_per_language / max(size, 1) for size in sizes.values()]
    )
    indexed = hashed.withColumn(
        "language", array_position(lit(list(sizes)), col("label")).cast("int") - 1
    )
    candidates = indexed.where(
        col("draw") <= fractions[col("language")]
    ).dropDuplicates(["language", "draw"])
    candidates = materialize(candidates)
    bottom_k = F.slice(sort_array(collect_list("draw")), 1, training.texts_per_language)
    ranks = candidates.groupBy("language").agg(
        posexplode(bottom_k).alias("rank", "draw")
    )
    sample = candidates.join(broadcast(ranks), ["language", "draw"])
    return tuple(sizes), sample.select(
        "language", "text", (col("rank") + 1).alias("rank")
    )


def _fit_weights(
    sample: DataFrame, blank: LanguageModel, training: TrainingConfig
) -> np.ndarray:
    """Train in a single task, streaming the sample in a new order each epoch, and collect the non-zero weights."""
    examples = sample.repartition(1).withColumn(
        "epoch", explode(sequence(lit(1), lit(training.epochs)))
    )
    ordered = examples.sortWithinPartitions(
        "epoch", random_bits("visit", training.seed, "epoch", "language", "rank")
    )
    train = partial(
        _train_ftrl, sample.sparkSession.sparkContext.broadcast(blank), training
    )
    nonzero = ordered.mapInArrow(train, "cell long, weight float").toArrow()
    weights = np.zeros_like(blank.weights)
    weights.flat[nonzero["cell"].to_numpy()] = nonzero["weight"].to_numpy()
    return weights


def _train_ftrl(
    blank: Broadcast, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run FTRL-Proximal. As in the paper, ``z`` accumulates the adjusted gradients and ``n`` the squared gradients."""
    model = blank.value
    z = np.zeros_like(model.weights)
    n = np.zeros_like(model.weights)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - training.l1, 0)
        return -soft_thresholded / (
            (training.beta + np.sqrt(n)) / training.alpha + training.l2
        )

    for batch in batches:
        for start in range(0, len(batch), training.batch_size):
            minibatch = batch.slice(start, training.batch_size)
            vectors = model.vectors(minibatch["text"])
            active, local_indices = np.unique(vectors.features, return_inverse=True)
            n_old = n[:, active]
            weights = compute_weights(z[:, active], n_old)
            errors = np.exp(
                _log_softmax(replace(vectors, features=local_indices).times(weights))
            )
            errors[np.arange(len(minibatch)), minibatch["language"].to_numpy()] -= 1
            gradient = np.array(
                [
                    np.bincount(
                        local_indices, np.repeat(e, vectors.lengths) * vectors.values
                    )
                    for e in errors.T
                ]
            )
            n[:, active] = n_new = n_old + gradient**2
            z[:, active] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / training.alpha * weights
            )
    weights = compute_weights(z, n).ravel()
    yield pa.record_batch(
        {"cell": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _fit_temperature(held_out: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on the held-out texts, or 1 if there are none.

    Labels are smoothed by one pseudo-error; otherwise a perfectly classified sample would drive the temperature to 0.
    """
    n_languages = len(model.languages)
    broadcast_model = held_out.sparkSession.sparkContext.broadcast(model)

    def compute_logits(texts: pa.Array) -> pa.Array:
        return list_array(
            broadcast_model.value.logits(texts).ravel(),
            np.full(len(texts), n_languages),
        )

    logits_udf = text_udf(held_out.sparkSession, compute_logits, "array<double>")
    scored = held_out.select("language", logits_udf("text").alias("logits")).toArrow()
    if not len(scored):
        return 1.0
    logits = (
        scored["logits"].combine_chunks().flatten().to_numpy().reshape(-1, n_languages)
    )
    smoothing = 1 / (len(scored) + 2)
    targets = (1 - smoothing) * np.eye(n_languages)[
        scored["language"].to_numpy()
    ] + smoothing / n_languages
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: -(
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _predict(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    log_probabilities = _log_softmax(shared.value.logits(texts))
    languages = pa.array(shared.value.languages).take(log_probabilities.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [languages, np.exp(log_probabilities.max(axis=1))], ["language", "score"]
    )
