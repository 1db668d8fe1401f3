"""Near-duplicate detection for embeddings, using LSH and randomised-rotation binary codes.

1. Each vector is encoded once (see ``binary_codes``) and assigned a bucket (``cell``) in each of a few hash tables.
2. Only the codes are shuffled to the buckets, where similarity estimates and confidence bounds prune nearly all pairs.
3. Full vectors are shuffled only for the remaining candidate pairs, whose cosines are recomputed in double precision.
   A pair is counted in the first table in which it collides, and each task emits only counts and a spanning forest.

Oversized buckets are split into tiles of bounded size. Large cliques of near duplicates skip pairwise comparison:
by the triangle inequality, vectors within half the threshold angle of the same centroid all match each other.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from lentigo.functions.draws import random_fraction
from lentigo.llm.binary_codes import CrossPolytopeLSH, Codes
from lentigo.llm.components import connected_components
from lentigo.llm.expressions import indices, unique_column_name
from lentigo.llm.joins import join_salted
from lentigo.operators.arrow import (
    append_columns,
    from_matrix,
    pack_rows,
    to_matrix,
    to_numpy,
    unpack_rows,
)
from lentigo.operators.frames import union_all
from lentigo.workspace import (
    Materializer,
    materialize,
    release_shuffles,
    scratch_tables,
)

MIN_COSINE = 0.9
FALSE_NEGATIVE_RATE = 0.001
SAMPLE_ROWS = 4096
MAX_CLIQUES = 256
BLOCK_ROWS = 1024
MAX_BROADCAST_CELLS = 200_000
# Number of hash tables whose codes are shuffled in one pass. Bounds shuffle disk usage.
TABLES_PER_PASS = 12

_MIN_SAMPLED_MEMBERS = 3
_VALUES_PER_CHUNK = 1 << 20
_NO_CLIQUE = -1
_BUCKET_KEYS = ["table", "cell", "length"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_TILE_MEMBER_SCHEMA = (
    "row long, table int, cell int, length int, low long, high long, block long"
)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    miss_chance: float = FALSE_NEGATIVE_RATE,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if their cosine similarity is at least ``min_cosine``. There are no false positives. A pair exactly
    at the threshold is missed with probability ``miss_chance``, and more similar pairs far less often. ``n_links``
    counts a row's direct matches, ``component_id`` is the smallest integer id in its connected component, and ``kept``
    flags the rows with that id. Centroids of large cliques are estimated from about ``sample_rows`` vectors; this is
    an optimisation and does not reduce recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, nor do vectors of
    different dimensions. Up to a few thousand dimensions are practical. Duplicate rows match each other, and rows with
    the same id belong to the same component. A row with a null id never matches: it is kept, with a null
    ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < miss_chance < 1):
        raise ValueError("min_cosine and miss_chance must lie between 0 and 1")
    ids = col(id_col).cast("long")
    rows = vectors.select(
        ids.alias("id"), when(ids.isNotNull(), col(vector_col)).alias("vector")
    )
    lsh = CrossPolytopeLSH(rows.count(), min_cosine, miss_chance)
    n_tables, _, _ = lsh.shape
    sample = rows.where(
        random_fraction("cliques", 0, "id") * lsh.n_rows < sample_rows
    ).limit(2 * sample_rows)
    encode = partial(
        _encode_vectors,
        lsh,
        _find_clique_centroids(sample.toArrow().sort_by("id")["vector"], min_cosine),
    )
    numbered = rows.withColumn("row", monotonically_increasing_id())
    with scratch_tables(vectors.sparkSession, "embedding-dedup") as store:
        encoded = store(
            append_columns(
                numbered,
                encode,
                "code binary, cells array<int>, clique int",
                max_rows=1024,
            )
        )
        table_batches = batched(range(n_tables), TABLES_PER_PASS)
        edges = union_all(
            [
                _find_edges(encoded, tables, min_cosine, store)
                for tables in table_batches
            ]
        )
        return materialize(
            _label_components(encoded, edges, store).withColumnRenamed("id", id_col)
        )


def drop_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the rows of ``vectors`` that ``find_embedding_duplicates`` marks as kept, with all their columns."""
    groups = find_embedding_duplicates(vectors, min_cosine, id_col, vector_col)
    key_col = unique_column_name(vectors, "_copy")
    duplicate_ids = groups.where(~col("kept")).select(col(id_col).alias(key_col))
    return vectors.join(duplicate_ids, col(id_col) == col(key_col), "left_anti")


def _find_edges(
    encoded: DataFrame, tables: Sequence[int], min_cosine: float, store: Materializer
) -> DataFrame:
    """Return ``id``, ``n_links`` and the tile-local component ``root`` per matched ``row`` and tile of ``tables``."""
    comparison_cols = [
        "id",
        "code",
        "clique",
        F.slice("cells", 1, col("table")).alias("earlier"),
    ]
    member_cols = ["row", *_TILE_KEYS, "block"]
    tiles = (
        _seats(encoded, tables, store)
        .select(*member_cols, *comparison_cols)
        .groupBy(_TILE_KEYS)
    )
    candidates = store(
        tiles.applyInArrow(
            lambda tile: _filter_candidate_rows(min_cosine, tile).select(member_cols),
            _TILE_MEMBER_SCHEMA,
        )
    )
    release_shuffles(encoded.sparkSession)
    candidate_tiles = (
        encoded.join(candidates.hint("merge"), "row")
        .select(*member_cols, *comparison_cols, "vector")
        .groupBy(_TILE_KEYS)
    )
    schema = "row long, id long, n_links long, root long"
    return store(
        candidate_tiles.applyInArrow(
            lambda tile: _verify_pairs(min_cosine, tile), schema
        )
    )


def _seats(encoded: DataFrame, tables: Sequence[int], store: Materializer) -> DataFrame:
    """Assign each vector to the tiles of its buckets. A tile compares block ``low`` with block ``high``.

    An oversized bucket is split into ``n_regular_blocks`` blocks followed by the blocks of its largest clique.
    Pairs of clique blocks need no tile, since their members are already known to match.
    """
    entries = encoded.select("*", posexplode("cells").alias("table", "cell")).where(
        col("table").isin(*tables)
    )
    entries = entries.withColumn("length", size("vector")).withColumn(
        "bucket", struct(*_BUCKET_KEYS)
    )
    clique_stats = when(col("clique") != _NO_CLIQUE, struct("count", "clique"))
    counts_by_bucket = entries.groupBy("bucket", "clique").count().groupBy("bucket")
    bucket_sizes = counts_by_bucket.agg(
        F.sum("count").alias("size"), F.max(clique_stats).alias("core")
    )
    oversized = store(bucket_sizes.where(col("size") > BLOCK_ROWS))
    if oversized.count() <= MAX_BROADCAST_CELLS:
        joined = entries.join(broadcast(oversized), "bucket", "left")
    else:
        joined = join_salted(
            entries,
            oversized,
            "bucket",
            oversized.select("bucket", "size"),
            "row",
            "left",
        )

    core_size = coalesce("core.count", lit(0))
    n_regular_blocks = coalesce(ceil((col("size") - core_size) / BLOCK_ROWS), lit(1))
    n_core_blocks = ceil(core_size / BLOCK_ROWS)
    in_core = col("clique") == col("core.clique")
    row_hash = xxhash64("row")
    block = when(in_core, n_regular_blocks + pmod(row_hash, n_core_blocks)).otherwise(
        pmod(row_hash, n_regular_blocks)
    )
    paired_blocks = indices(
        when(in_core, n_regular_blocks)
        .otherwise(n_regular_blocks + n_core_blocks)
        .cast("int")
    )
    assigned = joined.withColumn("block", block).withColumn(
        "partner", explode(paired_blocks)
    )
    return assigned.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _label_components(
    encoded: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Combine the verified ``edges`` with the implicit edges within cliques and label the connected components."""
    members = encoded.where(col("clique") != _NO_CLIQUE).groupBy("clique")
    cliques = members.agg(
        (count("*") - 1).alias("n_fellows"), F.min("id").alias("root")
    )
    rows = encoded.select("row", "id", "clique").join(
        broadcast(cliques), "clique", "left"
    )
    all_edges = edges.select("id", "root").union(
        rows.where(col("n_fellows") > 0).select("id", "root")
    )
    components = connected_components(
        all_edges.toDF("a", "b"), store
    ).withColumnRenamed("node", "id")
    counts = edges.groupBy("row").agg(F.sum("n_links").alias("n_found"))
    component = coalesce("component", "id")
    return (
        rows.join(counts.hint("merge"), "row", "left")
        .join(components.hint("merge"), "id", "left")
        .select(
            "id",
            (coalesce("n_found", lit(0)) + coalesce("n_fellows", lit(0))).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
    )


def _iter_valid_vectors(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices and values of valid vectors by dimension, rescaled losslessly so that squaring cannot overflow."""
    lengths = to_numpy(vectors.value_lengths().fill_null(0))
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        values = to_matrix(vectors.take(row_indices)).astype(np.float64)
        max_abs = abs(values).max(axis=1)
        if (is_valid := np.isfinite(max_abs) & (max_abs > 0)).any():
            yield row_indices[is_valid], np.ldexp(
                values[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
            )


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def _find_clique_centroids(
    sample: pa.ChunkedArray, min_cosine: float
) -> list[np.ndarray]:
    """Return the unit-length centroids of the densest neighbourhoods in the sample."""
    centres = []
    for _, values in _iter_valid_vectors(sample.combine_chunks()):
        unit_vectors = _l2_normalize(values).astype(np.float32)
        is_neighbour = np.vstack(
            [
                chunk @ unit_vectors.T >= min_cosine
                for chunk in np.array_split(unit_vectors, 8)
            ]
        )
        n_neighbours = is_neighbour.sum(axis=1)
        is_unassigned = np.ones(len(unit_vectors), bool)
        for seed_index in np.argsort(-n_neighbours, kind="stable")[
            : np.count_nonzero(n_neighbours >= _MIN_SAMPLED_MEMBERS)
        ]:
            if is_unassigned[seed_index]:
                centres.append(
                    _l2_normalize(
                        unit_vectors[is_neighbour[seed_index] & is_unassigned].sum(
                            axis=0, dtype=np.float64
                        )
                    )
                )
                is_unassigned &= ~is_neighbour[seed_index]
    return centres[:MAX_CLIQUES]


def _encode_vectors(
    cells: CrossPolytopeLSH, centres: list[np.ndarray], batch: pa.RecordBatch
) -> list[pa.Array]:
    """Return each vector's code and buckets (null if invalid), and the first clique whose centroid is close enough."""
    half_angle_cosine = math.sqrt((1 + cells.cosine) / 2) + 1e-9
    cliques = np.full(len(batch), _NO_CLIQUE, np.int32)
    order = np.zeros(len(batch), int)
    codes = [pa.nulls(1, pa.binary())]
    buckets = [pa.nulls(1, pa.list_(pa.int32()))]
    for row_indices, values in _iter_valid_vectors(batch["vector"]):
        unit_vectors = _l2_normalize(values)
        order[row_indices] = sum(map(len, codes)) + np.arange(len(row_indices))
        codes.append(pack_rows(Codes.of_units(unit_vectors).as_bytes()))
        buckets.append(from_matrix(cells.of_units(unit_vectors)))
        if clique_ids := [
            i
            for i, centre in enumerate(centres)
            if len(centre) == unit_vectors.shape[1]
        ]:
            is_close = (
                unit_vectors @ np.array([centres[i] for i in clique_ids]).T
                >= half_angle_cosine
            )
            cliques[row_indices] = np.where(
                is_close.any(axis=1),
                np.take(clique_ids, is_close.argmax(axis=1)),
                _NO_CLIQUE,
            )
    return [
        pa.concat_arrays(codes).take(order),
        pa.concat_arrays(buckets).take(order),
        pa.array(cliques),
    ]


def _find_candidate_pairs(
    min_cosine: float, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs not already resolved by a clique, an earlier hash table or a confidence bound."""
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    packed = unpack_rows(tile["code"].combine_chunks(), np.uint8)
    is_candidate = Codes.of_bytes(packed[left]).may_reach(
        Codes.of_bytes(packed[right]), min_cosine
    )
    is_candidate &= (cliques[left, None] != cliques[right]) | (
        cliques[right] == _NO_CLIQUE
    )
    a, b = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    a, b = left[a], right[b]
    for earlier_buckets in to_matrix(tile["earlier"].combine_chunks()).T:
        no_collision = earlier_buckets[a] != earlier_buckets[b]
        a, b = a[no_collision], b[no_collision]
    return a, b


def _sort_by_id(tile: pa.Table) -> pa.Table:
    return tile.sort_by([("id", "ascending"), ("row", "ascending")])


def _filter_candidate_rows(min_cosine: float, tile: pa.Table) -> pa.Table:
    tile = _sort_by_id(tile)
    return tile.filter(
        np.bincount(
            np.concatenate(_find_candidate_pairs(min_cosine, tile)), minlength=len(tile)
        )
        > 0
    )


def _verify_pairs(min_cosine: float, tile: pa.Table) -> pa.Table:
    tile = _sort_by_id(tile)
    ((_, values),) = _iter_valid_vectors(tile["vector"].combine_chunks())
    a, b = _find_candidate_pairs(min_cosine, tile)
    squared_norms = np.einsum("ij,ij->i", values, values)
    is_match = np.zeros(len(a), bool)
    for chunk in np.array_split(
        np.arange(len(a)), 1 + len(a) * values.shape[1] // _VALUES_PER_CHUNK
    ):
        dot_products = np.einsum("ij,ij->i", values[a[chunk]], values[b[chunk]])
        is_match[chunk] = (
            dot_products / np.sqrt(squared_norms[a[chunk]] * squared_norms[b[chunk]])
            >= min_cosine
        )
    a, b = a[is_match], b[is_match]
    n_links = np.bincount(np.concatenate([a, b]), minlength=len(tile))
    roots = tile["id"].take(_min_reachable_nodes(a, b, len(tile)))
    return pa.table(
        {"row": tile["row"], "id": tile["id"], "n_links": n_links, "root": roots}
    ).filter(n_links > 0)


def _min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``a`` and ``b``."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
