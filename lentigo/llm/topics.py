"""Unsupervised topic clustering with spherical k-means on each document's TF-IDF keywords.

Languages share very few words, so clustering them together would only recover the languages. Each language is
clustered separately, but within the same Spark jobs: words are feature-hashed with their language into a fixed number
of terms. The model therefore has ``n_terms * n_topics`` parameters regardless of corpus size. Texts are read once,
every iteration covers all documents, and only built-in functions are used.

A term and its weight are packed into one integer, an *entry*, because Spark sorts and copies arrays of integers much
faster than arrays of structs. Lambdas in higher-order functions are interpreted, so they are kept minimal.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    log,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    shiftleft,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lentigo.llm.expressions import (
    document_key,
    indices,
    let,
    unique_column_name,
    text_or_empty,
)
from lentigo.workspace import Materializer, materialize, scratch_tables

# Limits the centroids, which are sent to every task, to 16 MB.
MAX_MODEL_SIZE = 1 << 22

# Matches every word, and captures it from its first letter to its last if those span three characters or more.
_WORD_PATTERN = r"(?=\S)[^\s\p{L}]*+(\S{2,}[\p{L}\p{M}])?\S*"
# Sentinel term added to every document, so its document frequency is the language's document count.
_WILDCARD_TERM = -1
# Terms that occur in less than this fraction of a language's documents are down-weighted.
_RARE_TERM_FRACTION = 0.001
# An entry stores its term in the low bits and its fixed-point weight, in units of 1 / _WEIGHT_SCALE, in the high bits.
_TERM_BITS = (MAX_MODEL_SIZE - 1).bit_length()
_WEIGHT_SCALE = 1 << 24


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering parameters: topics per language, keywords per document, hashed terms, and k-means iterations."""

    n_topics: int = 8
    n_keywords: int = 32
    n_terms: int = 1 << 15
    rounds: int = 6

    def __post_init__(self):
        if min(self.n_topics, self.n_keywords, self.n_terms, self.rounds) < 1:
            raise ValueError(
                "the numbers of topics, keywords, terms and rounds must be positive"
            )
        if self.n_topics * self.n_terms > MAX_MODEL_SIZE:
            raise ValueError(f"n_topics * n_terms may be at most {MAX_MODEL_SIZE}")


def find_topics(
    docs: DataFrame,
    clustering: ClusteringConfig = ClusteringConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Cluster the documents and return each one's ``key``, word count ``n_tokens``, and per-language ``topic`` id.

    A null language is treated as a separate language; without ``lang_col``, all rows are clustered together. The topic
    is null if a document has no keyword: a word of at least three characters that occurs in some, but not all, other
    documents of its language. Ties go to the lowest topic id, and duplicate rows get the same topic. Each text is loaded
    fully into memory, which limits it to tens of megabytes. Other columns are ignored; empty input gives empty output.
    """
    key = _key(id_col, text_col, lang_col)
    n_topics = clustering.n_topics
    with scratch_tables(docs.sparkSession, "topics") as store:
        keyed = docs.select(
            key.alias("key"),
            key["lang"].alias("lang"),
            text_or_empty(text_col).alias("text"),
        )
        term_counts = store(_count_terms(keyed, clustering.n_terms))
        with_idf = term_counts.withColumn(
            "idf", _to_dense_array(_compute_idf(term_counts), clustering.n_terms, store)
        )
        top_keywords = with_idf.select(
            "key", "n_tokens", _top_keywords(clustering.n_keywords).alias("keywords")
        )
        doc_vectors = store(
            top_keywords.withColumn("keywords", _l2_normalise(col("keywords")))
        )
        # Seed the clusters by each document's top keyword, so the initial centroids already differ in content.
        assignments = doc_vectors.withColumn(
            "topic", pmod(F.hash(_unpack_term(get("keywords", 0))), lit(n_topics))
        )
        for _ in range(clustering.rounds):
            centroids = _to_dense_array(
                _compute_centroids(assignments, n_topics),
                clustering.n_terms * n_topics,
                store,
            )
            assignments = _assign_topics(doc_vectors, centroids, n_topics)
        return materialize(assignments.select("key", "n_tokens", "topic"))


def attach_topics(
    docs: DataFrame,
    topics: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Add or replace ``n_tokens`` and ``topic`` from the result of ``find_topics``."""
    key_col = unique_column_name(docs, "_key")
    match_col = unique_column_name(docs, "_found")
    keyed = docs.withColumn(key_col, _key(id_col, text_col, lang_col))
    lookup = topics.select("key", struct("n_tokens", "topic")).toDF(key_col, match_col)
    joined = keyed.join(lookup.hint("merge"), key_col, "left")
    return joined.withColumns(
        {name: col(match_col)[name] for name in ("n_tokens", "topic")}
    ).drop(key_col, match_col)


def _key(id_col: str, text_col: str, lang_col: str | None) -> Column:
    return document_key(id_col, text_col).withField(
        "lang", xxhash64(col(lang_col) if lang_col else lit(0))
    )


def _pack_entry(term: Column, scaled_weight: Column) -> Column:
    """Pack a term and its weight into one integer. The result is non-nullable so Spark can sort entries as primitives."""
    return coalesce(shiftleft(floor(scaled_weight), _TERM_BITS).bitwiseOR(term), lit(0))


def _unpack_term(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _TERM_BITS) - 1).cast("int")


def _unpack_weight(entry: Column) -> Column:
    return shiftright(entry, _TERM_BITS)


def _count_terms(texts: DataFrame, n_terms: int) -> DataFrame:
    """Return each document's ``key``, ``n_tokens``, distinct ``terms`` (hashed with ``lang``), and their ``counts``.

    Each step is a separate projection, because expressions nested in a higher-order function are interpreted with it.
    """
    terms, ends = col("terms"), col("ends")
    tokenized = texts.withColumn(
        "cores", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 1)
    )
    n_tokens = F.size("cores").cast("long").alias("n_tokens")
    words = tokenized.select(
        "key", "lang", n_tokens, array_remove("cores", "").alias("words")
    )
    hashed_terms = transform(
        "words", lambda word: coalesce(pmod(F.hash("lang", word), lit(n_terms)), lit(0))
    )
    sorted_terms = words.select(
        "key", "n_tokens", sort_array(hashed_terms).alias("terms")
    )
    run_ends = F.filter("places", lambda i: ~terms[i].eqNullSafe(get(terms, i + 1)))
    runs = sorted_terms.withColumn(
        "places", explode(array(indices(F.size(terms))))
    ).withColumn("ends", run_ends)
    counts = transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1)))
    return runs.select(
        "key", "n_tokens", array_distinct(terms).alias("terms"), counts.alias("counts")
    )


def _compute_idf(term_counts: DataFrame) -> DataFrame:
    """Compute the IDF of each term that occurs in multiple documents, damping terms too rare to define a topic."""
    terms = term_counts.select(
        "key.lang", explode(array_append("terms", _WILDCARD_TERM)).alias("term")
    )
    doc_freqs = terms.groupBy("lang", "term").agg(F.count("*").alias("n_holders"))
    # Each window partition is bounded: a language has at most one row per term.
    doc_fraction = col("n_holders") / F.max("n_holders").over(
        Window.partitionBy("lang")
    )
    shared_terms = doc_freqs.withColumn("share", doc_fraction).where(
        (col("term") != _WILDCARD_TERM) & (col("n_holders") > 1)
    )
    idf = -log("share") * log1p(col("share") / _RARE_TERM_FRACTION)
    return shared_terms.groupBy("term").agg(
        F.sum(idf * col("n_holders")) / F.sum("n_holders")
    )


def _top_keywords(n_keywords: int) -> Column:
    """Return entries for the top ``terms`` by TF-IDF weight, computed from ``counts`` and ``idf``, in descending order."""

    def pack_tfidf(term: Column, count: Column) -> Column:
        return _pack_entry(
            term,
            when(count > 1, (1 + log(count)) * scale).otherwise(scale)
            * col("idf")[term],
        )

    scale = float(_WEIGHT_SCALE)
    return F.slice(
        reverse(sort_array(zip_with("terms", "counts", pack_tfidf))), 1, n_keywords
    )


def _l2_normalise(keywords: Column) -> Column:
    """Drop zero-weight ``keywords`` and scale the rest to unit L2 norm."""

    def divide_by_norm(norm: Column) -> Column:
        nonzero = F.filter(keywords, lambda entry: _unpack_weight(entry) > 0)
        return transform(
            nonzero,
            lambda entry: _pack_entry(
                _unpack_term(entry), _unpack_weight(entry) / norm * _WEIGHT_SCALE
            ),
        )

    return let(
        sqrt(
            aggregate(
                keywords, lit(0.0), lambda acc, entry: acc + _unpack_weight(entry) ** 2
            )
        ),
        divide_by_norm,
    )


def _compute_centroids(assignments: DataFrame, n_topics: int) -> DataFrame:
    """Compute a unit centroid per language and topic, as (index, value) rows with index ``term * n_topics + topic``."""
    entry = col("entry")
    entries = assignments.select(
        "key.lang", "topic", explode("keywords").alias("entry")
    )
    weight = F.sum(_unpack_weight(entry) / _WEIGHT_SCALE)
    sums = entries.groupBy("lang", "topic", _unpack_term(entry).alias("term")).agg(
        weight.alias("weight")
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("lang", "topic")))
    normalised = sums.withColumn("weight", col("weight") / norm)
    return normalised.groupBy(col("term") * n_topics + col("topic")).agg(
        F.sum("weight")
    )


def _assign_topics(
    doc_vectors: DataFrame, centroids: Column, n_topics: int
) -> DataFrame:
    """Assign each distinct row the ``topic`` whose centroid has the highest cosine similarity to its ``keywords``.

    Similarities are summed over one row per keyword. The sums complete map-side, so only one row per text is shuffled.
    """
    entry = col("entry")
    entries = doc_vectors.withColumn("entry", explode_outer("keywords")).withColumn(
        "centres", centroids
    )
    entries = entries.withColumn(
        "centres", F.slice("centres", _unpack_term(entry) * n_topics + 1, n_topics)
    )
    similarities = array(
        *(
            F.sum(_unpack_weight(entry) * col("centres")[topic])
            for topic in range(n_topics)
        )
    )
    scored = entries.groupBy(doc_vectors.columns).agg(similarities.alias("cosines"))
    nearest_topic = array_position("cosines", array_max("cosines")).cast("int") - 1
    return scored.select(*doc_vectors.columns, nearest_topic.alias("topic"))


def _to_dense_array(values: DataFrame, size: int, store: Materializer) -> Column:
    """Convert (index, value) rows to a constant dense array, filling missing indices with 0.

    Reference it only once in the next projection, so that Spark reads it in place instead of copying it into every row.
    """
    dense = values.sparkSession.range(size).join(
        values.toDF("id", "value"), "id", "left"
    )
    indexed_value = struct("id", coalesce("value", lit(0)).cast("float").alias("value"))
    return store(
        dense.agg(sort_array(collect_list(indexed_value))["value"].alias("values"))
    ).scalar()
