"""Corpus sampling to meet target token shares by source, language, topic and so on.

Tokens are summed per cell, a combination of one level from each margin. Iterative proportional fitting
(raking) then scales the cell weights, one margin at a time, until each level's expected token count
matches its target. A cell's weight, capped at 1, is the sampling probability of its documents. Only
built-in functions are used, and fitting runs entirely on the aggregated cells.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lentigo.functions.draws import random_fraction
from lentigo.llm.expressions import unique_column_name
from lentigo.llm.joins import join_salted
from lentigo.llm.topics import ClusteringConfig, attach_topics, find_topics
from lentigo.workspace import Materializer, materialize, scratch_tables

logger = logging.getLogger(__name__)

# Up to this many cells are raked in a single partition and broadcast. Above this limit, raking and
# the join back to the documents use salted joins, with the same result.
MAX_COMPACT_CELLS = 200_000
_ITERATIONS_PER_CHECK = 4
# Keeps weights finite when a level's target exceeds its available tokens.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the levels (distinct values) of one column.

    With ``shares``, tokens are allocated in those proportions and unlisted levels get none; the ``None`` key
    refers to the null level. Otherwise a level's share is proportional to its token count raised to
    ``exponent``: 1 preserves the corpus distribution and 0 makes it uniform.

    ``within`` names the column of an earlier margin to nest under, such as topics within a language. Each parent
    level's target is then divided among its child levels, so the two margins never conflict. Without ``shares``,
    a child level's shortfall is redistributed to its siblings in proportion to their spare capacity.
    """

    column: str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0
    within: str | None = None

    def __post_init__(self):
        if self.shares is not None and (
            not self.shares or min(self.shares.values()) < 0
        ):
            raise ValueError(
                f"the shares of {self.column} must name a level, and none may be negative"
            )

    def level(self) -> Column:
        """Return the row's level as a non-null string key."""
        return _level_key(col(self.column))

    def claim(self, level: Column, tokens: Column) -> Column:
        """Return a level's unnormalized share."""
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        level_keys = array(*(_level_key(lit(name)) for name in self.shares))
        share_map = map_from_arrays(
            level_keys, lit([float(share) for share in self.shares.values()])
        )
        return coalesce(try_element_at(share_map, level), lit(0.0))


def add_tokens_and_topic(
    docs: DataFrame,
    clustering: ClusteringConfig = ClusteringConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Add or replace ``n_tokens`` (the word count) and ``topic`` (as assigned by ``find_topics``)."""
    return attach_topics(
        docs,
        find_topics(docs, clustering, id_col, text_col, lang_col),
        id_col,
        text_col,
        lang_col,
    )


def plan_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float = 0.5,
    seed: int = 42,
    tolerance: float = 1e-3,
    max_iterations: int = 40,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Add or replace ``probability`` and ``sampled`` so that the sample contains about ``token_share`` of all tokens.

    Raking stops when every level's relative error is within ``tolerance``, when no probability changes
    by more than ``tolerance``, or after ``max_iterations``. Sampling is without replacement: a level whose
    target exceeds its tokens is included in full, and a warning reports the largest relative error.

    Null is treated as a separate level. Rows with a null or non-positive token count have probability 0.
    Sampling uses a hash of ``seed``, the id and the token count, so it is deterministic across retries and
    repartitioning, and duplicate rows get the same result. Empty input produces empty output.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "name at least one margin, and a token_share above 0 and at most 1"
        )
    if any(
        margin.within not in (None, *(parent.column for parent in margins[:i]))
        for i, margin in enumerate(margins)
    ):
        raise ValueError("a margin can lie only within an earlier one")
    tokens = coalesce(col(tokens_col).cast("long"), lit(0))
    cell = struct(
        *(margin.level().alias(f"level_{i}") for i, margin in enumerate(margins))
    )
    with scratch_tables(docs.sparkSession, "mixing") as store:
        doc_tokens = docs.select(cell.alias("cell"), tokens.alias("tokens")).where(
            col("tokens") > 0
        )
        cells = store(
            doc_tokens.groupBy("cell").agg(
                F.sum("tokens").alias("tokens"), count("*").alias("n_documents")
            )
        )
        is_compact = cells.count() <= MAX_COMPACT_CELLS
        with_targets = _add_targets(cells, margins, token_share, store)
        raked = _rake(
            with_targets, len(margins), is_compact, tolerance, max_iterations, store
        )
        rates = materialize(
            raked.select(
                "cell", _sampling_probability().alias("probability"), "n_documents"
            )
        )

    key_col, rate_col, random_col = (
        unique_column_name(docs, prefix) for prefix in ("_cell", "_rate", "_draw")
    )
    random_value = random_fraction("mixture", seed, id_col, tokens)
    keyed_docs = docs.withColumns({key_col: cell, random_col: random_value})
    rate_lookup = rates.drop("n_documents").toDF(key_col, rate_col)
    if is_compact:
        with_rates = keyed_docs.join(broadcast(rate_lookup), key_col, "left")
    else:
        with_rates = join_salted(
            keyed_docs,
            rate_lookup,
            key_col,
            rates.drop("probability"),
            random_col,
            "left",
        )
    probability = when(tokens > 0, col(rate_col)).otherwise(0.0)
    return with_rates.withColumns(
        {"probability": probability, "sampled": col(random_col) < probability}
    ).drop(key_col, rate_col, random_col)


def _level_key(value: Column) -> Column:
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _add_targets(
    cells: DataFrame, margins: Sequence[Margin], token_share: float, store: Materializer
) -> DataFrame:
    """Add ``level_<i>`` and its token target ``target_<i>`` for each margin, plus the initial ``weight``."""
    cells = with_targets = cells.select(
        "*", "cell.*", lit(float(token_share)).alias("weight")
    )
    for i, margin in enumerate(margins):
        if margin.within:
            parent_index = [other.column for other in margins].index(margin.within)
            with_targets = _add_nested_target(
                store(with_targets), margin, i, parent_index, store
            )
            continue
        level_col = f"level_{i}"
        levels = cells.groupBy(level_col).agg(
            F.sum("tokens").alias("tokens"), count("*").alias("n_cells")
        )
        raw_share = margin.claim(col(level_col), col("tokens"))
        (tokens_per_share,) = levels.agg(
            try_divide(F.sum("tokens") * token_share, F.sum(raw_share))
        ).first()
        targets = levels.select(
            level_col, (raw_share * (tokens_per_share or 0.0)).alias(f"target_{i}")
        )
        with_targets = join_salted(
            with_targets, targets, level_col, levels.drop("tokens"), "cell"
        )
    return store(with_targets)


def _add_nested_target(
    cells: DataFrame, margin: Margin, i: int, parent_index: int, store: Materializer
) -> DataFrame:
    """Divide the parent margin's targets among its child levels. ``level_<i>`` becomes an (outer, inner) struct."""
    level_col = f"level_{i}"
    nested_level = struct(
        col(f"level_{parent_index}").alias("outer"), col(f"level_{i}").alias("inner")
    )
    cells = cells.withColumn(level_col, nested_level)
    aggs = [
        F.sum("tokens").alias("tokens"),
        count("*").alias("n_cells"),
        F.max(f"target_{parent_index}").alias("whole"),
    ]
    raw_share = margin.claim(col(level_col)["inner"], col("tokens"))
    levels = store(
        cells.groupBy(level_col)
        .agg(*aggs)
        .select("*", f"{level_col}.*", raw_share.alias("claim"))
    )
    share = coalesce(try_divide("claim", "all_claims"), lit(0.0))
    allocations = _add_parent_totals(levels, all_claims=col("claim")).withColumn(
        "target", col("whole") * share
    )
    if margin.shares is None:
        capped_target = least("target", "tokens")
        spare_capacity = col("tokens") - capped_target
        allocations = _add_parent_totals(
            store(allocations),
            excess=col("target") - capped_target,
            all_room=spare_capacity,
        )
        allocations = allocations.withColumn(
            "target",
            capped_target
            + spare_capacity * least(try_divide("excess", "all_room"), lit(1.0)),
        )
    targets = allocations.select(level_col, col("target").alias(f"target_{i}"))
    return join_salted(
        cells, targets, level_col, levels.select(level_col, "n_cells"), "cell"
    )


def _add_parent_totals(levels: DataFrame, **values: Column) -> DataFrame:
    sums = [F.sum(value).alias(name) for name, value in values.items()]
    totals = levels.groupBy("outer").agg(*sums, count("*").alias("n_levels"))
    return join_salted(
        levels,
        totals.drop("n_levels"),
        "outer",
        totals.select("outer", "n_levels"),
        "inner",
    )


def _add_expected_tokens(cells: DataFrame, i: int, is_compact: bool) -> DataFrame:
    """Add ``expected_<i>``, the expected token count of the cell's level in margin ``i`` at the current weights."""
    level_col = f"level_{i}"
    expected_tokens = F.sum(col("tokens") * _sampling_probability())
    if is_compact:
        return cells.withColumn(
            f"expected_{i}", expected_tokens.over(Window.partitionBy(level_col))
        )
    levels = cells.groupBy(level_col).agg(
        expected_tokens.alias(f"expected_{i}"), count("*").alias("n_cells")
    )
    return join_salted(
        cells,
        levels.drop("n_cells"),
        level_col,
        levels.select(level_col, "n_cells"),
        "cell",
    )


def _rake(
    cells: DataFrame,
    n_margins: int,
    is_compact: bool,
    tolerance: float,
    max_iterations: int,
    store: Materializer,
) -> DataFrame:
    max_error = 0.0
    for iteration in range(0, max_iterations, _ITERATIONS_PER_CHECK):
        cells = (cells.coalesce(1) if is_compact else cells).withColumn(
            "previous", _sampling_probability()
        )
        for i in [*range(n_margins)] * min(
            _ITERATIONS_PER_CHECK, max_iterations - iteration
        ):
            factor = coalesce(try_divide(f"target_{i}", f"expected_{i}"), lit(0.0))
            weight = least(col("weight") * factor, lit(_MAX_WEIGHT))
            scaled = (
                _add_expected_tokens(cells, i, is_compact)
                .withColumn("weight", weight)
                .drop(f"expected_{i}")
            )
            cells = scaled if is_compact else store(scaled)
        cells = store(cells).coalesce(1) if is_compact else cells
        max_error, max_delta = _convergence_metrics(cells, n_margins, is_compact)
        if min(max_error, max_delta) <= tolerance:
            break
    if max_error > tolerance:
        logger.warning(
            "the mixture misses a target by %.1f%%; a smaller token_share may meet it",
            100 * max_error,
        )
    return cells


def _convergence_metrics(
    cells: DataFrame, n_margins: int, is_compact: bool
) -> tuple[float, float]:
    """Return the maximum relative error against the targets and the maximum probability change since the last check."""
    for i in range(n_margins):
        cells = _add_expected_tokens(cells, i, is_compact)
    errors = array(
        *(
            F.abs(try_divide(f"expected_{i}", f"target_{i}") - 1)
            for i in range(n_margins)
        )
    )
    max_error, max_delta = cells.agg(
        F.max(array_max(errors)),
        F.max(F.abs(_sampling_probability() - col("previous"))),
    ).first()
    return max_error or 0.0, max_delta or 0.0
