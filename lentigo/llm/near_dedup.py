"""Near-duplicate detection with MinHash LSH and odd sketches.

1. Documents with identical shingle sets are deduplicated, keeping the one with the smallest id.
2. In each LSH bucket, two pivots (the smallest id and the smallest set) are compared with the other
   members. This takes linear time and connects a cluster of near-identical documents of any size.
3. Oversized buckets that still span multiple components, e.g. due to a common template, are pruned of
   members with too many unique shingles to match anything in the bucket. This bound is exact.
4. Buckets that remain oversized, e.g. pages assembled from shared snippets, are partitioned by their
   members' rarest passages (``lentigo.llm.prefix_split``), which is also exact.
5. The remaining members outside a partition's largest component are compared with its other members.
   Every pair that shares a bucket is therefore already connected, excluded by a bound, or compared.

Buckets are divided into tiles of bounded size. Each tile is first filtered using only sketches. Texts are
then shuffled only for members of a candidate pair, candidates are verified on their full shingle sets, and
each task emits only edges that merge two components. Candidate pairs are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from lentigo.llm.batches import (
    MAX_CHUNK_BYTES,
    lengths_to_offsets,
    concat_ranges,
    slice_by_budget,
    text_udf,
)
from lentigo.llm.components import connected_components
from lentigo.llm.expressions import document_key, unique_column_name, text_or_empty
from lentigo.llm.joins import join_salted
from lentigo.llm.odd_sketch import SIGNATURE_SCHEMA, SimilarityConfig
from lentigo.llm.prefix_split import FEW_PROBES, split_buckets
from lentigo.workspace import (
    Materializer,
    materialize,
    release_shuffles,
    scratch_tables,
)

# A member's load is its shingle count plus a fixed overhead, so each side of a tile holds
# about 500 short documents or half a million shingles.
TILE_LOAD = 500_000
_MEMBER_OVERHEAD = 1_000
_PAIRS_PER_CHUNK = 1 << 16
_TILE_MEMBER_SCHEMA = (
    "bucket long, tile long, id long, component long, probes boolean, as_probe boolean"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest integer id in the document's connected component, and ``kept`` flags the
    document with that id. A null or wordless text has no shingles and no edges. Rows with the same id count
    as one document, which can match through any of its texts. A row with a null id is never matched: its
    ``component_id`` is null and it is kept. Other columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.select(document_key("id", "text").alias("document"), "text")
    signature_udf = text_udf(spark, similarity.signatures, SIGNATURE_SCHEMA)
    with scratch_tables(spark, "near-dedup") as store:
        signatures = store(
            texts.select("document", signature_udf("text").alias("signature")).select(
                "document", "signature.*"
            )
        )
        components = connected_components(
            _find_edges(signatures, texts, similarity, store), store
        )
        labeled = signatures.select(
            col("document.id").alias("node"), "n_shingles"
        ).join(components, "node", "left")
        component = coalesce("component", "node")
        result_columns = [
            component.alias("component_id"),
            component.eqNullSafe(col("node")).alias("kept"),
        ]
        return materialize(
            labeled.select(col("node").alias(id_col), "n_shingles", *result_columns)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicates``, deduplicated by id and text."""
    temp_col = unique_column_name(docs, "_copy")
    clusters = find_near_duplicates(docs, similarity, id_col, text_col)
    release_shuffles(docs.sparkSession)
    duplicate_ids = clusters.where(~col("kept")).select(col(id_col).alias(temp_col))
    retained_docs = docs.join(
        duplicate_ids, col(id_col) == col(temp_col), "left_anti"
    ).withColumn(temp_col, xxhash64(col(text_col)))
    tiebreaker = to_json(struct("*").dropFields(text_col))
    is_first = (
        row_number().over(Window.partitionBy(id_col, temp_col).orderBy(tiebreaker)) == 1
    )
    return (
        retained_docs.withColumn(temp_col, is_first).where(col(temp_col)).drop(temp_col)
    )


def _find_edges(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return enough edges (a, b) to span every near-duplicate cluster."""
    valid_signatures = signatures.where(
        col("document.id").isNotNull() & (col("n_shingles") > 0)
    )
    unique_signatures = store(_deduplicate_signatures(valid_signatures))
    members = _find_colliding_buckets(unique_signatures, store)
    release_shuffles(signatures.sparkSession)
    candidates = store(
        unique_signatures.join(members, "id", "left_semi")
        .join(texts, "document")
        .dropDuplicates(["document"])
    )
    release_shuffles(signatures.sparkSession)

    with_pivot_probes = members.withColumns(
        {"component": col("id"), "probes": col("is_pivot"), "probe_load": lit(1)}
    )
    pivot_edges = _find_verified_edges(
        _as_single_partition(with_pivot_probes), candidates, similarity, store
    )
    components = connected_components(pivot_edges, store)
    release_shuffles(signatures.sparkSession)

    non_pivots = members.where(~col("is_pivot")).join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    unresolved, oversized_buckets = _find_unresolved_buckets(
        non_pivots.withColumn("component", coalesce("component", "id")), store
    )
    if not oversized_buckets.isEmpty():
        unresolved, oversized_buckets = _find_unresolved_buckets(
            _prune_by_overlap(unresolved, candidates, similarity), store
        )
    partitions = _as_single_partition(unresolved.where(~col("is_crowded")))
    if not oversized_buckets.isEmpty():
        partitions = partitions.unionByName(
            _split_oversized_buckets(
                unresolved.where("is_crowded"), candidates, similarity, store
            )
        )
    remaining_edges = _find_verified_edges(partitions, candidates, similarity, store)

    duplicate_signatures = unique_signatures.where(col("n_copies") > 1)
    exact_match_edges = join_salted(
        valid_signatures.select("fingerprint", col("document.id").alias("a")),
        duplicate_signatures.select("fingerprint", col("id").alias("b")),
        "fingerprint",
        duplicate_signatures.select("fingerprint", "n_copies"),
        "a",
    )
    return exact_match_edges.select("a", "b").union(components).union(remaining_edges)


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    duplicate_aggs = [F.min("document").alias("document"), count("*").alias("n_copies")]
    return (
        signatures.groupBy("fingerprint")
        .agg(*duplicate_aggs, *signature_aggs)
        .withColumn("id", col("document.id"))
    )


def _find_colliding_buckets(signatures: DataFrame, store: Materializer) -> DataFrame:
    """Return (bucket, id, load, member_load, is_pivot) for the members of every bucket with more than one member."""
    entries = signatures.select(
        explode("bands").alias("bucket"),
        "id",
        (col("n_shingles") + _MEMBER_OVERHEAD).alias("load"),
    )
    # Pack the load into the high bits with a hash of the id as tiebreaker, so the aggregate stays fixed-width.
    entries = entries.withColumn("rank", shiftleft("load", 32) + F.hash("id"))
    pivot_aggs = [F.min("id").alias("least_id"), F.min("rank").alias("least_rank")]
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("member_load"), *pivot_aggs
    )
    colliding_buckets = store(bucket_stats.where(col("size") > 1))
    members = join_salted(
        entries,
        colliding_buckets.drop("size"),
        "bucket",
        colliding_buckets.select("bucket", "size"),
        "id",
    )
    is_pivot = (col("id") == col("least_id")) | (col("rank") == col("least_rank"))
    return store(
        members.select(
            "bucket", "id", "load", "member_load", is_pivot.alias("is_pivot")
        )
    )


def _find_unresolved_buckets(
    members: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the members of buckets that span multiple components, and the oversized buckets among those.

    Members outside a bucket's largest component are its probes. A bucket is oversized (``is_crowded``) if it has
    more than ``FEW_PROBES`` probes or its comparisons exceed the capacity of one tile.
    """
    labeled = store(members.select("bucket", "id", "load", "component"))
    component_stats = labeled.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"),
        F.min("load").alias("least_load"),
        count("*").alias("size"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        F.sum("load").alias("member_load"),
        (F.sum("load") - F.max("load")).alias("probe_load"),
        F.min("least_load").alias("least_load"),
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("n_probes"),
    )
    exceeds_tile = col("probe_load") / TILE_LOAD * col("member_load") > TILE_LOAD
    is_oversized = exceeds_tile | (col("n_probes") > FEW_PROBES)
    unresolved_buckets = store(
        bucket_stats.where(col("probe_load") > 0).withColumn("is_crowded", is_oversized)
    )
    joined = join_salted(
        labeled,
        unresolved_buckets.drop("size"),
        "bucket",
        unresolved_buckets.select("bucket", "size"),
        "id",
    )
    return joined.withColumn(
        "probes", col("component") != col("largest")
    ), unresolved_buckets.where("is_crowded")


def _prune_by_overlap(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of oversized buckets that share too few shingles to match even the bucket's smallest set.

    A match requires ``100 * overlap >= min_percent * (size + other_size - overlap)``. A document's overlap with
    any other is at most the number of its shingles that also occur elsewhere in the oversized buckets.
    """
    shingles = _explode_member_shingles(
        members.where("is_crowded"), candidates, similarity
    ).select("document.id", "shingle")
    id_ranges = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last_id")
    )
    unique_counts = (
        id_ranges.where(col("id") == col("last_id"))
        .groupBy("id")
        .agg(count("*").alias("n_own"))
    )
    # Skip the bound for ids with multiple texts, since their shingles cannot be attributed to one text here.
    single_text_ids = candidates.groupBy("id").count().where(col("count") == 1)
    with_unique_counts = members.join(
        unique_counts.join(single_text_ids, "id", "left_semi"), "id", "left"
    )
    size, min_size = (
        col(load_col) - _MEMBER_OVERHEAD for load_col in ("load", "least_load")
    )
    max_overlap = size - coalesce("n_own", lit(0))
    can_match = 100 * max_overlap >= similarity.min_percent * (
        size + greatest(min_size - max_overlap, lit(0))
    )
    return with_unique_counts.where(~col("is_crowded") | can_match)


def _explode_member_shingles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_udf = text_udf(
        members.sparkSession, similarity.shingle_lists, "array<long>"
    )
    member_docs = candidates.join(members, "id", "left_semi")
    return member_docs.select("document", explode(shingle_udf("text")).alias("shingle"))


def _as_single_partition(members: DataFrame) -> DataFrame:
    """Treat each bucket as a single logical partition (``part``)."""
    return members.selectExpr(
        "bucket",
        "bucket AS part",
        "id",
        "component",
        "probes",
        "probe_load",
        "member_load",
    )


def _split_oversized_buckets(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    doc_sizes = candidates.select(
        "id",
        "document",
        "n_shingles",
        (col("n_shingles") + _MEMBER_OVERHEAD).alias("load"),
    )
    shingles = _explode_member_shingles(members, candidates, similarity)
    return split_buckets(
        members.join(doc_sizes, ["id", "load"]), shingles, similarity.min_percent, store
    )


def _find_verified_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return verified edges between the components of probes and those of other members in the same partition."""
    sketches = candidates.select("id", "n_shingles", "bands", "sketch")
    candidate_members = _build_tiles(_seats(members), sketches).mapInArrow(
        partial(_filter_candidate_members, similarity), _TILE_MEMBER_SCHEMA
    )
    tiles = _build_tiles(
        store(candidate_members), candidates.select(*sketches.columns, "text")
    )
    return store(
        tiles.mapInArrow(partial(_verify_candidates, similarity), "a long, b long")
    )


def _seats(members: DataFrame) -> DataFrame:
    """Assign each member to one column of its partition's tile grid, and each probe to one row as well."""
    n_rows, n_columns = (
        ceil(col(load_col) / TILE_LOAD) for load_col in ("probe_load", "member_load")
    )
    row, column = (pmod(xxhash64("id"), n) for n in (n_rows, n_columns))

    def build_assignments(tiles: Column, as_probe: bool) -> Column:
        probe_flag = lit(as_probe).alias("as_probe")
        return transform(
            tiles, lambda tile: struct(xxhash64("part", tile).alias("tile"), probe_flag)
        )

    column_assignments = build_assignments(
        sequence(column, n_rows * n_columns - 1, n_columns), False
    )
    row_assignments = build_assignments(
        sequence(row * n_columns, (row + 1) * n_columns - 1), True
    )
    assignments = when(
        col("probes"), concat(column_assignments, row_assignments)
    ).otherwise(column_assignments)
    return members.select("bucket", "id", "component", "probes", inline(assignments))


def _build_tiles(assignments: DataFrame, documents: DataFrame) -> DataFrame:
    """Collect the assignments into one row per tile. ``earlier`` holds the high 32 bits of each earlier band's bucket."""
    earlier_buckets = F.slice(
        "bands", 1, (array_position("bands", col("bucket")) - 1).cast("int")
    )
    earlier_prefixes = transform(
        earlier_buckets, lambda bucket: shiftright(bucket, 32).cast("int")
    )
    joined = assignments.join(documents, "id").where(
        array_contains("bands", col("bucket"))
    )
    joined = joined.withColumn("earlier", earlier_prefixes).drop("bands")
    return (
        joined.groupBy("bucket", "tile")
        .agg(collect_list(struct("*")).alias("seats"))
        .select("seats")
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of assignment pairs that pass the size and sketch filters, each only in its first shared band."""
    assignments = tiles.flatten()
    ids, components, sizes, is_probe, as_probe = (
        assignments.field(name).to_numpy(False)
        for name in ("id", "component", "n_shingles", "probes", "as_probe")
    )
    sketches = np.frombuffer(
        b"".join(assignments.field("sketch").to_pylist()), np.uint64
    ).reshape(len(assignments), -1)
    is_earlier = (
        np.arange(similarity.n_bands)
        < assignments.field("earlier").value_lengths().to_numpy()[:, None]
    )
    earlier_prefixes = np.zeros(is_earlier.shape, np.int32)
    earlier_prefixes[is_earlier] = assignments.field("earlier").flatten().to_numpy()

    tile_idx = np.repeat(np.arange(len(tiles)), tiles.value_lengths().to_numpy())
    probe_idx = np.flatnonzero(as_probe)
    member_idx = np.flatnonzero(~as_probe)
    tile_sizes = np.bincount(tile_idx[member_idx], minlength=len(tiles))
    member_offsets = lengths_to_offsets(tile_sizes)[tile_idx[probe_idx]]
    n_members = tile_sizes[tile_idx[probe_idx]]
    for chunk in slice_by_budget(n_members, _PAIRS_PER_CHUNK):
        a = np.repeat(probe_idx[chunk], n_members[chunk])
        b = member_idx[concat_ranges(member_offsets[chunk], n_members[chunk])]
        is_eligible = (components[a] != components[b]) & (
            ~is_probe[b] | (ids[a] < ids[b])
        )
        is_eligible &= 100 * np.minimum(
            sizes[a], sizes[b]
        ) >= similarity.min_percent * np.maximum(sizes[a], sizes[b])
        a, b = a[is_eligible], b[is_eligible]
        hamming_distance = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1)
        passes_sketch_filter = (
            similarity.estimate(hamming_distance) >= similarity.least_estimate
        )
        a = a[passes_sketch_filter]
        b = b[passes_sketch_filter]
        shares_earlier_band = (
            (earlier_prefixes[a] == earlier_prefixes[b]) & is_earlier[a]
        ).any(axis=1)
        yield a[~shares_earlier_band], b[~shares_earlier_band]


def _filter_candidate_members(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_budget(
            batch["seats"].value_lengths().to_numpy(), _PAIRS_PER_CHUNK
        ):
            tiles = batch["seats"][chunk]
            assignments = pa.RecordBatch.from_struct_array(tiles.flatten())
            is_candidate = np.zeros(len(assignments), bool)
            for a, b in _find_candidate_pairs(similarity, tiles):
                is_candidate[a] = is_candidate[b] = True
            yield assignments.select(
                ["bucket", "tile", "id", "component", "probes", "as_probe"]
            ).filter(is_candidate)


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["seats"]
        text_offsets = lengths_to_offsets(
            pc.binary_length(tiles.flatten().field("text")).to_numpy()
        )
        for chunk in slice_by_budget(
            np.diff(text_offsets[tiles.offsets.to_numpy()]), MAX_CHUNK_BYTES
        ):
            roots = _union_similar_components(similarity, tiles[chunk])
            yield pa.record_batch(
                [
                    pa.array(nodes, pa.int64())
                    for nodes in (roots.keys(), roots.values())
                ],
                ["a", "b"],
            )


def _union_similar_components(
    similarity: SimilarityConfig, tiles: pa.ListArray
) -> dict[int, int]:
    """Merge similar components with union-find and return a child-to-root map. Already connected pairs are skipped."""
    assignments = tiles.flatten()
    shingle_sets = similarity.shingle_sets(assignments.field("text"))
    components = assignments.field("component").to_pylist()
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for probe_idx, member_idx in _find_candidate_pairs(similarity, tiles):
        for a, b in zip(probe_idx.tolist(), member_idx.tolist()):
            min_root, max_root = sorted(
                (find_root(components[a]), find_root(components[b]))
            )
            if min_root != max_root and similarity.holds(
                shingle_sets[a], shingle_sets[b]
            ):
                parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
