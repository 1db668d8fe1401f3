"""Point-in-time URL filtering of web captures, using the blocklists and allowlists in effect at fetch time.

Each list is a change log of timestamped entries. An entry is valid from its timestamp until the next entry
for the same list and pattern, or until it expires. A capture is exploded into the patterns that could match
its URL and joined to the validity intervals that contain its fetch time. Each pattern's history is bucketed
into periods of a few entries, which keeps the join fan-out small even for frequent or bursty list updates.
Only built-in functions are used.

A pattern is a host with an optional path and query. ``example.org`` matches that host and all its
subdomains, ``example.org/ads`` matches ``/ads`` and everything below it on those hosts, and
``example.org/find?q=1`` matches only that path with exactly that query.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    to_json,
    transform,
    trim,
    try_url_decode,
    unix_micros,
    upper,
    url_encode,
    when,
    xxhash64,
)

from lentigo.llm.expressions import WHITESPACE, indices, let
from lentigo.llm.joins import left_join_lookup, join_salted
from lentigo.operators.ordering import with_running_totals
from lentigo.workspace import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
# Intervals are broadcast if their estimated size is within this limit. Otherwise they are shuffled,
# and the hosts with the most captures are salted.
MAX_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 128
_INTERVALS_PER_PERIOD = 4

# Optional scheme and user, the host, an optional port, the path, and an optional query.
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)(\?[^#]+)?"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|\d+\.\d+\.\d+\.\d+)$"
_UNRESERVED_ESCAPE = r"(?i)\A%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
# A percent escape, a run of non-ASCII characters, a bare percent sign, or a run of other ASCII characters.
_URL_TOKEN_PATTERN = r"%[0-9A-Fa-f]{2}|\P{ASCII}+|%|[\p{ASCII}&&[^%]]+"
_MAX_TIMESTAMP_MICROS = 2**63 - 1
_MICROS_PER_HOUR = 3_600_000_000


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log of list entries to validity intervals: (list_name, pattern, action, valid_from, valid_to).

    ``entries`` has ``list_name``, ``pattern``, ``action`` (block, allow or remove), ``effective_at`` and
    optionally ``expires_at``. Intervals are half-open, [valid_from, valid_to), and null means unbounded, so an
    entry with a null ``effective_at`` has always applied. Entries with the same list, pattern and timestamp are
    deduplicated by action precedence (block, then allow, then remove) and then by latest expiry. Entries with
    no host or an unknown action are ignored, and a null list name is treated as a list of its own.
    """
    expiry = (
        _to_micros("expires_at", _MAX_TIMESTAMP_MICROS)
        if "expires_at" in entries.columns
        else lit(_MAX_TIMESTAMP_MICROS)
    )
    normalised = entries.select(
        col("list_name").cast("string"),
        let(_parse_url(col("pattern")), _format_pattern).alias("pattern"),
        lower(trim("action")).alias("action"),
        _to_micros("effective_at", -_MAX_TIMESTAMP_MICROS).alias("start"),
        expiry.alias("expiry"),
    )
    valid_entries = normalised.where(
        col("pattern").isNotNull() & col("action").isin(BLOCK, ALLOW, REMOVE)
    )
    precedence = array_position(lit([REMOVE, ALLOW, BLOCK]), col("action"))
    top_entry = F.max(struct(precedence, "expiry", "action"))
    by_start = valid_entries.groupBy("list_name", "pattern", "start")
    history = by_start.agg(
        top_entry["action"].alias("action"), top_entry["expiry"].alias("expiry")
    )
    with_end = _with_next_start(history).withColumn(
        "end", least("next_start", "expiry")
    )
    intervals = with_end.where((col("action") != REMOVE) & (col("start") < col("end")))
    valid_from = timestamp_micros(nullif("start", lit(-_MAX_TIMESTAMP_MICROS))).alias(
        "valid_from"
    )
    valid_to = timestamp_micros(nullif("end", lit(_MAX_TIMESTAMP_MICROS))).alias(
        "valid_to"
    )
    return intervals.select("list_name", "pattern", "action", valid_from, valid_to)


def apply_url_filters(
    captures: DataFrame,
    intervals: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add or replace ``blocked``, and the best matching entry's ``list_name``, ``pattern``, ``action`` and ``valid_from``.

    Among the entries that match a URL at its fetch time, the longest host takes precedence, then the longest
    path, then block over allow. If nothing matches, the capture is not blocked and the other columns are null.
    Matching ignores the scheme, user, port and fragment, and normalises repeated slashes, ``.`` and ``..`` segments,
    unnecessary percent-encoding, and the host's case and trailing dot. Internationalised hosts are not converted
    to or from punycode, so list both forms.

    A URL that is null or has no host matches nothing. A capture with a null fetch time matches only open-ended
    entries. Every input row is returned, including duplicates. If ``intervals`` is empty, nothing is blocked.
    """
    entries = materialize(_to_entry_structs(intervals))
    max_labels, max_steps = (
        n or 0
        for n in entries.agg(F.max("entry.n_labels"), F.max("entry.n_steps")).first()
    )
    url = col(url_col).cast("string")
    fetched_at = col(time_col).cast("timestamp")
    capture_key = struct(
        col(id_col).alias("id"), url.alias("url"), fetched_at.alias("fetched_at")
    )
    patterns = let(
        _parse_url(url), lambda parts: _candidate_patterns(parts, max_labels, max_steps)
    )
    candidates = captures.select(
        capture_key.alias("capture"), explode(patterns).alias("pattern")
    )
    fetched_micros = _to_micros("capture.fetched_at", _MAX_TIMESTAMP_MICROS - 1)
    matches = _look_up(
        candidates, entries.select("entry.pattern").distinct(), "pattern"
    ).withColumn("instant", fetched_micros)
    active_matches = _look_up(*_bucket_by_period(matches, entries), "slot").where(
        (_valid_from_micros() <= fetched_micros) & (fetched_micros < _valid_to_micros())
    )

    joined, match_col = left_join_lookup(
        captures, capture_key, active_matches.groupBy("capture").agg(F.max("entry"))
    )
    match_fields = {
        name: col(match_col)[name]
        for name in ("list_name", "pattern", "action", "valid_from")
    }
    return joined.withColumns(
        {"blocked": match_fields["action"].eqNullSafe(BLOCK), **match_fields}
    ).drop(match_col)


def _with_next_start(history: DataFrame) -> DataFrame:
    """Add the ``next_start`` of the same list and pattern, without sorting a pattern's whole history in one task.

    The window is partitioned by hour. A sentinel row ends each hour with the first start of the next non-empty hour.
    """
    hourly = history.withColumn("hour", floor(col("start") / _MICROS_PER_HOUR))
    first_starts = hourly.groupBy("list_name", "pattern", "hour").agg(
        F.min("start").alias("start")
    )
    previous_hour = lag("hour").over(
        Window.partitionBy("list_name", "pattern").orderBy("hour")
    )
    sentinels = first_starts.withColumn("hour", previous_hour).dropna(subset="hour")
    with_sentinels = hourly.unionByName(sentinels, allowMissingColumns=True)
    hour_window = Window.partitionBy("list_name", "pattern", "hour").orderBy("start")
    return with_sentinels.withColumn(
        "next_start", lead("start", 1, _MAX_TIMESTAMP_MICROS).over(hour_window)
    ).dropna(subset="action")


def _to_entry_structs(intervals: DataFrame) -> DataFrame:
    """Wrap each interval in an ``entry`` struct that sorts by precedence."""
    specificity = [
        size("parts.labels").alias("n_labels"),
        size("parts.steps").alias("n_steps"),
    ]
    entry = struct(
        *specificity, "action", "list_name", "pattern", "valid_from", "valid_to"
    )
    return intervals.withColumn("parts", _parse_url(col("pattern"))).select(
        entry.alias("entry")
    )


def _look_up(captures: DataFrame, table: DataFrame, on: str) -> DataFrame:
    table = materialize(table)
    (estimated_bytes,) = table.agg(
        F.sum(octet_length(to_json(struct("*"))) + _ROW_BYTES)
    ).first()
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return captures.join(broadcast(table), on)
    captures = materialize(captures)
    return join_salted(captures, table, on, captures.groupBy(on).count(), "capture")


def _bucket_by_period(
    matches: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the captures with their ``slot`` join key (pattern, period), and the entries with each slot they overlap.

    Captures and interval endpoints are ordered by time in one distributed sort. The period is the number of
    the pattern's intervals that started earlier, integer-divided by ``_INTERVALS_PER_PERIOD``.
    """
    endpoints = entries.select(
        "entry.pattern",
        "entry",
        posexplode(array(_valid_to_micros(), _valid_from_micros())).alias(
            "opens", "instant"
        ),
    )
    events = endpoints.unionByName(
        matches.withColumn("opens", lit(0)), allowMissingColumns=True
    )
    sort_keys = ["instant", desc("opens"), xxhash64("capture", "entry")]
    slot = expr(f"struct(pattern, opens_before DIV {_INTERVALS_PER_PERIOD} AS period)")
    bucketed = with_running_totals(
        materialize(events), ["pattern"], sort_keys, ["opens"]
    ).withColumn("slot", slot)
    periods = sequence(F.min("slot.period"), F.max("slot.period"))
    entry_periods = (
        bucketed.dropna(subset="entry")
        .groupBy("entry")
        .agg(explode(periods).alias("period"))
    )
    entry_slots = entry_periods.select(
        struct("entry.pattern", "period").alias("slot"), "entry"
    )
    return bucketed.dropna(subset="capture").select("capture", "slot"), entry_slots


def _valid_from_micros() -> Column:
    return _to_micros("entry.valid_from", -_MAX_TIMESTAMP_MICROS)


def _valid_to_micros() -> Column:
    return _to_micros("entry.valid_to", _MAX_TIMESTAMP_MICROS)


def _to_micros(column: str, default: int) -> Column:
    return coalesce(unix_micros(col(column).cast("timestamp")), lit(default))


def _parse_url(url: Column) -> Column:
    """Parse a URL into host ``labels`` (just one for an IP address) and ``steps``: the path segments, then the query."""

    def extract_components(trimmed_url: Column) -> Column:
        host, path, query = (
            regexp_extract(trimmed_url, _URL_PATTERN, group) for group in (1, 2, 3)
        )
        return array(
            lower(coalesce(try_url_decode(host), host)),
            let(path, _normalise_percent_encoding),
            let(query, _normalise_percent_encoding),
        )

    def split_components(components: Column) -> Column:
        host = components[0]
        path = components[1]
        query = components[2]
        labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
            split(host, r"\.")
        )
        steps = array_append(
            let(regexp_extract_all(path, lit("/[^/]+"), 0), _remove_dot_segments), query
        )
        return struct(
            array_remove(labels, "").alias("labels"),
            array_remove(steps, "").alias("steps"),
        )

    return let(
        let(btrim(url.cast("string"), lit(WHITESPACE)), extract_components),
        split_components,
    )


def _normalise_percent_encoding(text: Column) -> Column:
    """Canonicalise a path or query: decode unreserved characters, uppercase other escapes, and percent-encode non-ASCII."""

    def normalise_token(token: Column) -> Column:
        escape = when(token.rlike(_UNRESERVED_ESCAPE), try_url_decode(token)).otherwise(
            upper(token)
        )
        is_ascii = octet_length(token) == length(token)
        return (
            when(token.startswith("%"), escape)
            .when(is_ascii, token)
            .otherwise(url_encode(token))
        )

    tokens = transform(
        regexp_extract_all(text, lit(_URL_TOKEN_PATTERN), 0), normalise_token
    )
    return when(text.rlike(r"%|\P{ASCII}"), array_join(tokens, "")).otherwise(text)


def _remove_dot_segments(segments: Column) -> Column:
    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "/..", parent).otherwise(array_append(path, segment))

    without_single_dots = array_remove(segments, "/.")
    resolved = aggregate(
        without_single_dots, array().cast("array<string>"), resolve_segment
    )
    return when(array_contains(segments, "/.."), resolved).otherwise(
        without_single_dots
    )


def _format_pattern(parts: Column) -> Column:
    pattern = concat(array_join(parts["labels"], "."), array_join(parts["steps"], ""))
    return when(size(parts["labels"]) > 0, pattern)


def _candidate_patterns(parts: Column, max_labels: int, max_steps: int) -> Column:
    """Combine every host suffix with every prefix of the steps, up to the maximum depth of any listed pattern."""
    labels, steps = parts["labels"], parts["steps"]
    n_hosts = least(size(labels), lit(max_labels))
    n_paths = least(size(steps), lit(max_steps)) + 1
    hosts = transform(
        indices(n_hosts), lambda i: array_join(F.slice(labels, -i - 1, i + 1), ".")
    )
    paths = transform(indices(n_paths), lambda n: array_join(F.slice(steps, 1, n), ""))
    return flatten(
        transform(paths, lambda path: transform(hosts, lambda host: concat(host, path)))
    )
