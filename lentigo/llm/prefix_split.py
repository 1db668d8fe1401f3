"""Split oversized buckets of shingle sets into small logical partitions without separating any similar pair.

Shingles that occur in exactly the same documents are merged into one *passage*, weighted by shingle count. With
passages ordered rarest first, two similar sets can skip only a bounded weight before their first shared passage, and
only a little more before the next. Each bucket member is therefore replicated to one partition for every passage
that could be its next shared one, and partitions that are still oversized are split again. This is prefix filtering
with positional bounds (Xiao, Wang, Lin and Yu, 2008), applied recursively.

Splitting is only an optimization. A partition that would not benefit is left intact and compared in full.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    size,
    struct,
    xxhash64,
)

from lentigo.llm.joins import join_salted
from lentigo.operators.frames import union_all
from lentigo.workspace import Materializer

# A partition is oversized if its members are compared with more probes than this.
FEW_PROBES = 64
_MAX_SPLITS = 8
# Approximate cost of moving a member into a partition, measured in comparisons.
_MOVE_COST = 8
# Allow some growth: a passage shared by all members splits nothing, but must be consumed to reach those that do.
_TOLERATED_GROWTH = 1.25
_MEMBER_COLUMNS = ["bucket", "id", "document", "n_shingles", "load", "component"]


def split_buckets(
    members: DataFrame, shingles: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Return the members of partitions that span multiple components, with ``part``, ``probes`` and partition loads.

    ``members`` has ``bucket``, ``id``, ``document``, ``n_shingles``, ``load`` and ``component``; ``shingles`` has each
    ``document``'s distinct ``shingle`` values. Comparing each partition's probes with its members connects all
    members of a bucket whose Jaccard similarity is at least ``min_percent``.
    """
    passages = materialize(_find_shared_passages(shingles, materialize))
    initial_cols = {
        "parent": col("bucket"),
        "part": col("bucket"),
        "common": lit(0),
        "rest": col("n_shingles"),
    }
    assignments = materialize(members.select(_MEMBER_COLUMNS).withColumns(initial_cols))
    partitions = materialize(_aggregate_partitions(assignments))
    results = []
    for _ in range(_MAX_SPLITS):
        oversized = partitions.where(col("n_probes") > FEW_PROBES)
        if oversized.isEmpty():
            break
        grouped_extensions = _add_prefix_extensions(
            assignments, oversized, passages, min_percent
        ).groupBy("part")
        split_costs = grouped_extensions.agg(
            (_MOVE_COST * F.sum(size("moves"))).alias("cost")
        )
        split_candidates = materialize(
            oversized.join(split_costs, "part")
            .where(col("cost") <= _comparison_count())
            .drop("cost")
        )
        child_assignments = materialize(
            _explode_prefix_extensions(
                _add_prefix_extensions(
                    assignments, split_candidates, passages, min_percent
                )
            )
        )
        child_partitions = materialize(_aggregate_partitions(child_assignments))
        remaining_comparisons = child_partitions.groupBy(
            col("parent").alias("part")
        ).agg(F.sum(_comparison_count()).alias("left"))
        within_growth_limit = (
            coalesce("left", lit(0)) <= _TOLERATED_GROWTH * _comparison_count()
        )
        accepted_splits = materialize(
            split_candidates.join(remaining_comparisons, "part", "left")
            .where(within_growth_limit)
            .select("part", "size")
        )
        results.append(
            _add_probe_flags(
                assignments, partitions.join(accepted_splits, "part", "left_anti")
            )
        )
        assignments = child_assignments
        partitions = materialize(
            join_salted(
                child_partitions,
                accepted_splits.select(col("part").alias("parent")),
                "parent",
                accepted_splits,
                "part",
            )
        )
    return materialize(union_all([*results, _add_probe_flags(assignments, partitions)]))


def _find_shared_passages(shingles: DataFrame, materialize: Materializer) -> DataFrame:
    """Collect each document's shared passages as (passage, weight, rest), where ``rest`` is the weight after it."""
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("document")).alias("holders")
    )
    by_document_set = shingle_stats.where(col("n_holders") > 1).groupBy(
        "n_holders", "holders"
    )
    passages = materialize(
        by_document_set.agg(
            F.min("shingle").alias("shingle"), count("*").alias("weight")
        ).drop("holders")
    )
    document_passages = join_salted(
        shingles,
        passages,
        "shingle",
        passages.select("shingle", "n_holders"),
        "document",
    )
    frequency_window = Window.partitionBy("document").orderBy(
        desc("n_holders"), "shingle"
    )
    with_remaining_weight = document_passages.withColumn(
        "rest", F.sum("weight").over(frequency_window) - col("weight")
    )
    passage_struct = struct(col("shingle").alias("passage"), "weight", "rest")
    return with_remaining_weight.groupBy("document").agg(
        collect_list(passage_struct).alias("passages")
    )


def _aggregate_partitions(assignments: DataFrame) -> DataFrame:
    """Return one row of statistics per partition that spans multiple components.

    Members outside the ``largest`` component act as probes. ``is_closed`` marks a partition that represents pairs
    with no further shared passages. Two such sets are similar only if both are similar to the ``smallest`` member,
    so that member is the only probe.
    """
    components = assignments.groupBy("parent", "part", "component").agg(
        count("*").alias("size"),
        F.sum("load").alias("load"),
        F.min(struct("n_shingles", "id", "load")).alias("smallest"),
        F.max("rest").alias("rest"),
    )
    partitions = components.groupBy("parent", "part").agg(
        F.sum("size").alias("size"),
        F.sum("load").alias("member_load"),
        F.max(struct("size", "load", "component")).alias("largest"),
        F.min("smallest").alias("smallest"),
        (F.max("rest") == 0).alias("is_closed"),
    )
    probe_cols = {
        "n_probes": expr("IF(is_closed, 1, size - largest.size)"),
        "probe_load": expr("IF(is_closed, smallest.load, member_load - largest.load)"),
    }
    return partitions.where(col("size") > col("largest.size")).withColumns(probe_cols)


def _comparison_count() -> Column:
    return col("n_probes").cast("double") * col("size")


def _join_partition_stats(assignments: DataFrame, partitions: DataFrame) -> DataFrame:
    return join_salted(
        assignments,
        partitions.drop("parent"),
        "part",
        partitions.select("part", "size"),
        "id",
    )


def _add_prefix_extensions(
    assignments: DataFrame, partitions: DataFrame, passages: DataFrame, min_percent: int
) -> DataFrame:
    """Add ``moves``: the passages a member could share next, plus a null sentinel if it needs no further overlap.

    ``common`` is the weight a member already shares with its partition, and ``rest`` is its remaining weight.
    """

    def can_reach_threshold(passage: Column) -> Column:
        suffix_weight = passage["weight"] + passage["rest"]
        max_overlap = col("common") + suffix_weight
        min_union = col("n_shingles") + greatest(
            col("smallest.n_shingles") - max_overlap, lit(0)
        )
        return (suffix_weight <= col("rest")) & (
            100 * max_overlap >= min_percent * min_union
        )

    sentinel = expr(
        "array(struct(CAST(NULL AS BIGINT) AS passage, 0L AS weight, 0L AS rest))"
    )
    extensions = F.filter(
        coalesce(concat("passages", sentinel), sentinel), can_reach_threshold
    )
    return (
        _join_partition_stats(assignments, partitions)
        .join(passages, "document", "left")
        .withColumn("moves", extensions)
    )


def _explode_prefix_extensions(assignments: DataFrame) -> DataFrame:
    return assignments.withColumn("move", explode("moves")).select(
        *_MEMBER_COLUMNS,
        col("part").alias("parent"),
        xxhash64("part", "move.passage").alias("part"),
        (col("common") + col("move.weight")).alias("common"),
        "move.rest",
    )


def _add_probe_flags(assignments: DataFrame, partitions: DataFrame) -> DataFrame:
    is_probe = expr(
        "IF(is_closed, id = smallest.id, component != largest.component)"
    ).alias("probes")
    return _join_partition_stats(assignments, partitions).select(
        "bucket", "part", "id", "component", is_probe, "probe_load", "member_load"
    )
