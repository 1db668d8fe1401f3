"""Boilerplate removal by deduplicating lines across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    size,
    transform,
    unhex,
    when,
)

from lentigo.llm.expressions import (
    WHITESPACE,
    ascii_lower,
    document_key,
    indices,
    let,
    split_lines,
    text_or_empty,
    add_derived_columns,
)
from lentigo.llm.joins import left_join_lookup, join_salted
from lentigo.workspace import materialize, scratch_tables


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines whose normalized form occurs in at least ``min_documents`` documents.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. Normalized lines shorter
    than ``min_length`` code points are always kept. Only 128-bit line hashes are counted and
    shuffled; each document is then joined to the line positions to drop and rebuilt within its row.

    Returns ``docs`` with the cleaned text, plus ``n_lines`` (the original count) and ``n_dropped``,
    overwriting any columns with those names. Null text counts as one empty line and stays null. Rows
    with the same id and text count as one document and get the same result; a null id is treated like
    any other id. Empty input produces empty output.
    """
    doc_key = document_key(id_col, text_col)
    with scratch_tables(docs.sparkSession, "line-dedup") as store:
        lines = store(
            _hash_lines(
                docs.select(
                    doc_key.alias("document"), text_or_empty(text_col).alias("text")
                ),
                min_length,
            )
        )
        doc_counts = lines.groupBy("line_hash").agg(
            count_distinct("document").alias("n_documents")
        )
        frequent_hashes = store(doc_counts.where(col("n_documents") >= min_documents))
        duplicate_lines = join_salted(
            lines,
            frequent_hashes.select("line_hash"),
            "line_hash",
            frequent_hashes,
            "document",
            "left_semi",
        )
        positions_by_doc = materialize(
            duplicate_lines.groupBy("document").agg(collect_set("position"))
        )
    joined, positions_col = left_join_lookup(docs, doc_key, positions_by_doc)
    drop_positions = coalesce(col(positions_col), array().cast("array<int>"))

    def build_output_columns(lines: Column) -> dict[str, Column]:
        retained_lines = transform(
            array_except(indices(size(lines)), drop_positions),
            lambda position: lines[position],
        )
        return {
            text_col: when(
                size(drop_positions) > 0, array_join(retained_lines, "\n")
            ).otherwise(col(text_col)),
            "n_lines": size(lines).cast("long"),
            "n_dropped": size(drop_positions).cast("long"),
        }

    return add_derived_columns(
        joined, split_lines(text_or_empty(text_col)), build_output_columns
    ).drop(positions_col)


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return a (document, position, line_hash) row for each line of at least ``min_length`` after trimming."""

    def hash_line(trimmed: Column) -> Column:
        return when(length(trimmed) >= min_length, unhex(md5(ascii_lower(trimmed))))

    hashes = transform(
        split_lines(col("text")),
        lambda line: let(btrim(line, lit(WHITESPACE)), hash_line),
    )
    return texts.select(
        "document", posexplode(hashes).alias("position", "line_hash")
    ).dropna(subset="line_hash")
