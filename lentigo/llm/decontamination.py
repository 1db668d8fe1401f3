"""Finding passages of benchmark items in training documents, by a prefix-filtered set join.

A window of an item is a set of shingles, and a document contains the window only if it has them all.
So the prefix that a match must share is a single shingle, and the rarest one in the corpus is chosen.
Documents are joined on these prefix tokens alone. The token's place in the window fixes where the
window would start, length and position bounds discard what cannot fit, and the remaining candidates
are compared word by word. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lentigo.llm.expressions import (
    ascii_lower,
    document_key,
    indices,
    let,
    unique_column_name,
    text_or_empty,
    add_derived_columns,
    extract_words,
)
from lentigo.llm.joins import left_join_lookup, join_salted
from lentigo.workspace import materialize, scratch_tables

# Lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC_WORD = r"[a-z0-9\x80-\x{10FFFF}]+"
SHINGLE_WORDS = 3
# A side of the benchmark is measured, and broadcast up to this size. Beyond it both sides are
# shuffled, and the shingles and windows that are frequent in the corpus are salted.
MAX_BROADCAST_BYTES = 128 << 20
_ROW_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. ``hit_words`` has the
    positions, from 0, of the document's words inside any occurrence of a window. ``item_ids`` has the
    distinct ids of those windows' items as sorted strings.

    Null texts have no words. An item without an id contaminates but is not listed, and repeated items
    count once. Every row of ``docs`` is returned, judged by its own text whatever its id. An empty
    benchmark contaminates nothing.
    """
    items = benchmark.select(
        col(item_id_col).cast("string").alias("item"),
        _tokenize(item_text_col).alias("words"),
    )
    marked, candidates = _add_candidate_windows(
        docs, items, window_words, id_col, text_col
    )

    def columns(found: Column) -> dict[str, Column]:
        n_hit = size(found["hit_words"]).cast("long")
        listed = {name: found[name] for name in ("hit_words", "item_ids")}
        return {
            "n_words": found["n_words"],
            "n_hit": n_hit,
            **listed,
            "contaminated": n_hit > 0,
        }

    verdict = let(
        _tokenize(text_col), lambda words: _summarize_matches(words, col(candidates))
    )
    return add_derived_columns(marked, verdict, columns).drop(candidates)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_contamination`` finds no window."""
    items = benchmark.select(
        lit(None).cast("string").alias("item"), _tokenize(item_text_col).alias("words")
    )
    marked, candidates = _add_candidate_windows(
        docs, items, window_words, id_col, text_col
    )
    n_found = let(
        _tokenize(text_col),
        lambda words: size(_verify_candidates(words, col(candidates))),
    )
    name = unique_column_name(marked, "_clean")
    judged = add_derived_columns(
        marked, col(candidates).isNull() | (n_found == 0), lambda clean: {name: clean}
    )
    return judged.where(col(name)).drop(name, candidates)


def _tokenize(text_col: str) -> Column:
    return extract_words(ascii_lower(text_or_empty(text_col)), ALPHANUMERIC_WORD)


def _add_candidate_windows(
    docs: DataFrame, items: DataFrame, window_words: int, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """``docs`` with a list of (words, items, starts) for the windows that may occur, and that column's name."""
    key = document_key(id_col, text_col)
    with scratch_tables(docs.sparkSession, "decontamination") as store:
        windows = store(_distinct_windows(items, window_words))
        # A window that is shorter than a shingle is its own.
        width = least(size("words"), lit(SHINGLE_WORDS))
        shingles = store(
            _explode_shingles(windows.drop("items").withColumn("width", width))
        )
        widths = sorted(
            n for (n,) in shingles.select("width").distinct().collect()
        ) or [SHINGLE_WORDS]
        tokenised = docs.select(
            key.alias("document"), _tokenize(text_col).alias("words")
        )
        tokens = _explode_shingles(tokenised.withColumn("width", explode(lit(widths))))

        prefixes = store(
            _select_rarest_shingles(
                shingles,
                _count_shingles(tokens, store(shingles.select("shingle").distinct())),
            )
        )

        def join_benchmark(
            rows: DataFrame, table: DataFrame, on: str, strings: Column | None = None
        ) -> DataFrame:
            if _is_broadcastable(table, strings):
                return rows.join(broadcast(table), on)
            return join_salted(
                rows, table, on, prefixes.select(on, "count").distinct(), "document"
            )

        start = col("position") - col("offset")
        matched = join_benchmark(tokens, prefixes.drop("count"), "shingle")
        fitting = matched.where(
            (start >= 0) & (start + col("length") <= col("n_words"))
        )
        places = fitting.groupBy("document", "window").agg(
            collect_set(start).alias("starts")
        )
        described = join_benchmark(places, windows, "window", concat("words", "items"))
        candidates = described.groupBy("document").agg(
            collect_list(struct("words", "items", "starts"))
        )
        return left_join_lookup(docs, key, materialize(candidates))


def _is_broadcastable(table: DataFrame, strings: Column | None = None) -> bool:
    """Whether the rows of a stored join side, with their list of ``strings``, are within the broadcast bound."""
    row_bytes = lit(_ROW_BYTES).cast("long")
    if strings is not None:
        row_bytes = aggregate(
            strings, row_bytes, lambda total, value: total + 16 + octet_length(value)
        )
    (n_bytes,) = table.agg(F.sum(row_bytes)).first()
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _count_shingles(tokens: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often the ``wanted`` shingles occur. Where they are too many to filter by, all shingles are counted.

    Either way tasks add up their own counts first, so a frequent shingle is no hot key.
    """
    counted = (
        tokens.join(broadcast(wanted), "shingle", "left_semi")
        if _is_broadcastable(wanted)
        else tokens
    )
    return counted.groupBy("shingle").count()


def _distinct_windows(items: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows: (window, words, items). Their numbers are stable only once they are stored."""

    def cut(words: Column) -> Column:
        n_windows = greatest(size(words) - window_words + 1, least(size(words), lit(1)))
        return transform(
            indices(n_windows), lambda start: F.slice(words, start + 1, window_words)
        )

    occurrences = items.select("item", explode(let(col("words"), cut)).alias("words"))
    distinct = occurrences.groupBy("words").agg(collect_set("item").alias("items"))
    return distinct.withColumn("window", monotonically_increasing_id())


def _explode_shingles(rows: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_words`` and a row per run of ``width`` words, with its ``position`` and ``shingle``.

    The words are zipped with themselves, shifted. A narrow shingle is padded with nulls, which hashing skips.
    """
    n_shingles = greatest(size("words") - col("width") + 1, lit(0))
    lengths = (
        when(col("width") > shift, n_shingles).otherwise(0)
        for shift in range(SHINGLE_WORDS)
    )
    shifted = (
        F.slice("words", start, length) for start, length in enumerate(lengths, 1)
    )
    runs = posexplode(arrays_zip(*shifted)).alias("position", "run")
    exploded = rows.withColumn("n_words", size("words")).select("*", runs)
    return exploded.withColumn("shingle", xxhash64("run")).drop("words", "run")


def _select_rarest_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each window's prefix token: (window, length, shingle, offset), and its ``count`` in the corpus."""
    counted = shingles.join(frequencies, "shingle", "left")
    rarity = struct(coalesce("count", lit(0)).alias("count"), "shingle", "position")
    rarest = counted.groupBy("window", "n_words").agg(F.min(rarity).alias("rarest"))
    return rarest.select("window", "n_words", "rarest.*").toDF(
        "window", "length", "count", "shingle", "offset"
    )


def _verify_candidates(words: Column, candidates: Column) -> Column:
    """The candidates that do occur, with just the starts at which they do."""

    def verified(candidate: Column) -> Column:
        window = candidate["words"]
        starts = F.filter(
            candidate["starts"],
            lambda start: F.slice(words, start + 1, size(window)) == window,
        )
        return candidate.withField("starts", starts)

    return F.filter(
        transform(candidates, verified), lambda candidate: size(candidate["starts"]) > 0
    )


def _summarize_matches(words: Column, candidates: Column) -> Column:
    def covered(match: Column) -> Column:
        reach = size(match["words"]) - 1
        return flatten(
            transform(match["starts"], lambda start: sequence(start, start + reach))
        )

    def union(lists: Column) -> Column:
        return coalesce(sort_array(array_distinct(flatten(lists))), array())

    def summary(matches: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            union(transform(matches, covered)).alias("hit_words"),
            union(matches["items"]).alias("item_ids"),
        )

    return let(_verify_candidates(words, candidates), summary)
