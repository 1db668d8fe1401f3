"""Repairing conversations, so that user and assistant take turns after an optional system row.

A conversation is cut into pages of bounded size, and most are a single page. Built-in functions find each row's
fault and spell the page as one letter per row. Only those letters reach Python, where ``role_edits`` decodes
them, and built-in functions then apply the edits to the texts.

The pages of a long conversation are decoded side by side, from every state. A second Viterbi pass over their
summaries fixes the state at each border, which gives exactly the edits of one pass over all rows.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lentigo.llm.expressions import WHITESPACE, let, text_or_empty, add_derived_columns
from lentigo.llm.role_edits import (
    END,
    START,
    Transition,
    edit_rows,
    decode_page_boundaries,
    page_moves,
)
from lentigo.operators.arrow import arrow_schema
from lentigo.operators.frames import broadcast_if_small
from lentigo.operators.ordering import with_running_totals
from lentigo.workspace import materialize, ship_package

ROWS_PER_PAGE = 256
# The ids of more long conversations than this are shuffled, and adaptive execution splits the largest.
MAX_BROADCAST_IDS = 1_000_000

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_EDITS_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<source: int, role: string>>>"
)
_TRANSITIONS_SCHEMA = "array<array<struct<state: int, cost: long, label: int>>>"
_PAGES_PER_BATCH = 64


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The repaired conversations, one row per ``conv_id`` and ``page``; ``is_whole`` if that is its only page.

    Rows are taken by turn, nulls first, then by role and text. A row's first fault counts: ``blank`` (only white
    space), ``duplicate`` (role and text seen earlier) or ``truncated`` (not ending in ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, null if they overflow, and ``illegal`` the neighbours whose roles'
    initials are not su, ua or au. Keeping a row is free, giving it the role user or assistant costs 3, inserting
    an empty one 3, and deleting one 4, which blank and duplicate rows must be; a truncated row that stays adds 3.
    ``audit`` spells the edits of least ``cost``, on a tie the ASCII-least, and ``turns`` has their result.

    A null role or text is empty, and the rows without an id are one conversation. A repeated row is a duplicate.
    A text may be as long as ``ROWS_PER_PAGE`` of its kind fit in a task. Other columns are ignored; no rows give
    no rows.
    """
    ship_package(turns.sparkSession)
    key = struct(col(id_col).alias("id"))
    rows = turns.select(
        key,
        col(turn_col).cast("long"),
        text_or_empty(role_col),
        text_or_empty(text_col),
    )
    rows = rows.toDF("key", "turn", "role", "text")
    too_long = (
        rows.groupBy("key").count().where(col("count") > ROWS_PER_PAGE).select("key")
    )
    long_keys = broadcast_if_small(too_long, MAX_BROADCAST_IDS)
    repaired = _apply_edits(
        _paginate_short_conversations(rows.join(long_keys, "key", "left_anti")),
        is_whole=True,
    )
    if long_keys.isEmpty():
        return repaired
    return repaired.union(
        _apply_edits(
            _paginate_long_conversations(rows.join(long_keys, "key", "left_semi")),
            is_whole=False,
        )
    )


def explode_repaired_turns(pages: DataFrame) -> DataFrame:
    """The result of ``repair_conversations`` as rows of ``conv_id``, ``turn`` (anew from 0), ``role`` and ``text``."""
    cut = pages.where(~col("is_whole")).withColumn("n", size("turns"))
    numbered = with_running_totals(cut, ["conv_id"], ["page"], ["n"]).select(
        "conv_id", "n_before", "turns"
    )
    all_pages = numbered.union(
        pages.where("is_whole").select("conv_id", lit(0), "turns")
    )
    return all_pages.selectExpr("*", "posexplode(turns)").selectExpr(
        "conv_id", "n_before + pos AS turn", "col.*"
    )


def build_repair_report(pages: DataFrame) -> DataFrame:
    """One row per conversation: its ``COUNTS``, ``audit`` and the SHA-256 of its repaired lines of ``role:text``.

    SHA-256 cannot be split, so a long conversation's pages stream through one task here, a few at a time.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    written = pages.withColumn("lines", array_join(lines, "\n").cast("binary"))
    whole = written.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    cut = written.where(~col("is_whole")).withColumn(
        "key", struct(col("conv_id").alias("id"))
    )
    totals = cut.groupBy("key").agg(
        *(when(count(n) == count("*"), try_sum(n)).alias(n) for n in COUNT_COLUMNS)
    )
    digests = _scan_pages_in_order(
        cut.select("key", "page", "audit", "lines"),
        _compute_digest,
        "audit string, digest string",
    )
    return whole.union(
        totals.join(digests, "key").select("key.id", *COUNT_COLUMNS, "audit", "digest")
    )


def _paginate_short_conversations(rows: DataFrame) -> DataFrame:
    """Each short conversation as a page that leads from the start to the end."""

    def repeats(row: Column, place: Column) -> Column:
        return exists(
            F.slice("rows", 1, place),
            lambda other: (other.text == row.text) & (other.role == row.role),
        )

    gathered = sort_array(collect_list(struct("turn", "role", "text"))).alias("rows")
    pages = (
        rows.repartition("key")
        .groupBy("key")
        .agg(gathered)
        .withColumn("repeats", transform("rows", repeats))
    )
    nothing = array().cast("array<struct<turn: long, initial: string>>")
    return _encode_pages(pages).withColumns(
        {"entry": lit(START), "exit": lit(END), "before": nothing}
    )


def _paginate_long_conversations(rows: DataFrame) -> DataFrame:
    """Long conversations as pages, each with the states at its borders and the row ``before`` it.

    Equal rows are counted first, so that any number of them is spread over pages like other rows.
    """
    counted = rows.groupBy("key", "turn", "role", "text").agg(count("*").alias("n"))
    placed = with_running_totals(counted, ["key"], ["turn", "role", "text"], ["n"])
    spread = placed.selectExpr(
        "*",
        f"explode(sequence(n_before DIV {ROWS_PER_PAGE}, (n_before + n - 1) DIV {ROWS_PER_PAGE})) AS page",
    )
    start = col("page") * ROWS_PER_PAGE
    n_here = least(col("n_before") + col("n"), start + ROWS_PER_PAGE) - greatest(
        "n_before", start
    )
    copies = array_repeat(struct("turn", "role", "text"), n_here.cast("int"))
    gathered = spread.groupBy("key", "page").agg(
        sort_array(flatten(collect_list(copies))).alias("rows")
    )

    first_places = placed.groupBy("key", "role", sha2("text", 256)).agg(
        F.min("n_before").alias("place")
    )
    firsts = first_places.groupBy(
        "key", expr(f"place DIV {ROWS_PER_PAGE}").alias("page")
    )
    firsts = firsts.agg(collect_list(col("place") % ROWS_PER_PAGE).alias("firsts"))
    repeats = expr(
        "transform(rows, (entry, place) -> array_contains(firsts, bigint(place)) IS NOT TRUE)"
    )
    pages = gathered.join(firsts.hint("merge"), ["key", "page"], "left").withColumn(
        "repeats", repeats
    )
    pages = materialize(_encode_pages(pages))

    summaries = pages.select(
        "key",
        "page",
        _page_udf(page_moves, _TRANSITIONS_SCHEMA)("letters").alias("moves"),
    )
    borders = _scan_pages_in_order(
        summaries, _scan_boundary_states, "page long, entry int, exit int"
    )
    tails = pages.selectExpr("key", "page + 1 AS page", "element_at(marks, -1) AS tail")
    bordered = pages.join(borders.hint("merge"), ["key", "page"]).join(
        tails.hint("merge"), ["key", "page"], "left"
    )
    return bordered.withColumn("before", array_compact(array("tail")))


def _encode_pages(pages: DataFrame) -> DataFrame:
    """Add the rows' ``faults``, their turns and role initials as ``marks``, and the page's ``letters``."""

    def fault(row: Column, repeats: Column) -> Column:
        def by_last_character(last: Column) -> Column:
            return (
                when(last == "", "blank")
                .when(repeats, "duplicate")
                .when(~last.isin(*".!?"), "truncated")
            )

        return let(right(rtrim(row.text, lit(WHITESPACE)), lit(1)), by_last_character)

    def letter(mark: Column, own_fault: Column) -> Column:
        kind = when(mark.initial.isin(*"sua"), mark.initial).otherwise("o")
        return (
            when(own_fault.isNull(), kind)
            .when(own_fault == "truncated", upper(kind))
            .otherwise("x")
        )

    marks = transform(
        "rows",
        lambda row: struct(
            row.turn.alias("turn"), row.role.substr(1, 1).alias("initial")
        ),
    )
    marked = pages.withColumns(
        {"faults": zip_with("rows", "repeats", fault), "marks": marks}
    )
    return marked.withColumn(
        "letters", array_join(zip_with("marks", "faults", letter), "")
    )


def _apply_edits(pages: DataFrame, is_whole: bool) -> DataFrame:
    """Decode and apply each page's edits. A gap or an illegal pair across a border counts for the later page."""

    def repaired(turn: Column) -> Column:
        row = get("rows", turn.source)
        return struct(
            coalesce(turn.role, row.role).alias("role"),
            coalesce(row.text, lit("")).alias("text"),
        )

    edits = _page_udf(edit_rows, _EDITS_SCHEMA)("letters", "entry", "exit")
    decoded = add_derived_columns(
        pages, edits, lambda own: {"edits": own, "marks": concat("before", "marks")}
    )
    missing = (
        "try_subtract(array_max(numbers), array_min(numbers)) - (size(numbers) - 1)"
    )
    is_illegal = "(mark, place) -> (get(marks, place - 1).initial || mark.initial) NOT IN ('su', 'ua', 'au')"
    return decoded.withColumn(
        "numbers", array_distinct(array_compact("marks.turn"))
    ).select(
        col("key.id").alias("conv_id"),
        (lit(0) if is_whole else col("page")).cast("long").alias("page"),
        lit(is_whole).alias("is_whole"),
        expr(f"IF(size(numbers) = 0, 0L, {missing}) AS gaps"),
        *(
            expr(f"bigint(size(filter(faults, fault -> fault = '{name}'))) AS {name}")
            for name in DEFECT_TYPES
        ),
        expr(f"bigint(size(filter(marks, {is_illegal}))) AS illegal"),
        "edits.cost",
        "edits.audit",
        transform("edits.turns", repaired).alias("turns"),
    )


def _page_udf(function: Callable, result: str) -> Callable[..., Column]:
    kind = arrow_schema(f"result {result}").field(0).type

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), kind
        )

    return arrow_udf(apply, result)


def _scan_pages_in_order(
    pages: DataFrame, scan: Callable[[Iterator[dict]], Iterator[dict]], fields: str
) -> DataFrame:
    """Stream each conversation's pages through ``scan``, which yields rows of ``fields``."""
    result = StructType([pages.schema["key"], *StructType.fromDDL(fields)])
    schema = to_arrow_schema(result)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(i, _PAGES_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _PAGES_PER_BATCH)
        )
        conversations = groupby(
            (page for part in parts for page in part.to_pylist()), itemgetter("key")
        )
        found = ({"key": key} | row for key, own in conversations for row in scan(own))
        return (
            pa.RecordBatch.from_pylist(list(some), schema)
            for some in batched(found, _PAGES_PER_BATCH)
        )

    return (
        pages.repartition("key")
        .sortWithinPartitions("key", "page")
        .mapInArrow(scan_partition, result)
    )


def _scan_boundary_states(pages: Iterator[dict]) -> Iterator[dict]:
    steps = (
        [[Transition(**move) for move in own] for own in page["moves"]]
        for page in pages
    )
    return (
        {"page": page, "entry": entry, "exit": last}
        for page, (entry, last) in enumerate(decode_page_boundaries(steps))
    )


def _compute_digest(pages: Iterator[dict]) -> Iterator[dict]:
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for page in pages:
        audits.append(page["audit"])
        if page["lines"]:
            digest.update(separator + page["lines"])
            separator = b"\n"
    yield {"audit": "".join(audits), "digest": digest.hexdigest()}
