"""Tests for URL filtering. All URLs and list entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from unittest.mock import patch

import pytest

from lentigo.llm import url_filters
from lentigo.llm.url_filters import apply_url_filters, build_validity_intervals
from lentigo.operators.frames import create_local_df
from tests.llm.corpora import sorted_tuples, add_conflicting_columns

LIST_ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"
ACTION_PRECEDENCE = ["remove", "allow", "block"]


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2024, 1, day_of_month, tzinfo=UTC)


def run_url_filter(spark, captures: list[tuple], entries: list[tuple]):
    changelog_df = create_local_df(
        spark,
        [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries],
        LIST_ENTRY_SCHEMA,
    )
    captures_df = create_local_df(
        spark,
        [(page_id, url, day(fetch_day)) for page_id, url, fetch_day in captures],
        CAPTURE_SCHEMA,
    )
    return apply_url_filters(
        add_conflicting_columns(captures_df), build_validity_intervals(changelog_df)
    )


def reference_filter_decision(
    entries: list[tuple], host: str, path: str, fetch_day: int | None
) -> tuple:
    """Replay the changelog up to the fetch time and apply the most specific active entry that matches."""
    fetch_day, state = fetch_day or 99, {}
    sorted_entries = sorted(
        entries,
        key=lambda entry: (
            entry[3] or 0,
            ACTION_PRECEDENCE.index(entry[2]),
            entry[4] or 100,
        ),
    )
    for name, pattern, action, start, end in sorted_entries:
        if (start or 0) <= fetch_day:
            state[name, pattern] = action if fetch_day < (end or 100) else "remove"
    matches = []
    for (name, pattern), action in state.items():
        pattern_host, _, pattern_path = pattern.partition("/")
        path_matches = f"{path}/".startswith(f"/{pattern_path}/") or not pattern_path
        if (
            action != "remove"
            and f".{host}".endswith(f".{pattern_host}")
            and path_matches
        ):
            matches.append(
                (pattern_host.count("."), pattern.count("/"), action, name, pattern)
            )
    *_, action, name, pattern = max(matches, default=(None,) * 3)
    return action == "block", name, pattern


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_matches_changelog_replay(spark, salted, broadcast_bytes):
    rng = random.Random(17)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "c.test", "test"]
    paths = ["", "/ads", "/ads/x", "/adsx", "/news"]
    days = [None, *range(1, 12)]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts[:5]) + rng.choice(paths),
            rng.choice(ACTION_PRECEDENCE),
        )
        + (rng.choice(days), rng.choice([None] * 12 + days))
        for _ in range(90)
    ]
    sampled_hosts = rng.choices(hosts, [9, 3, 3, 3, 3, 1], k=600)
    fetches = [(host, rng.choice(paths), rng.choice(days)) for host in sampled_hosts]
    captures = [
        (i, f"https://{host}{path}", fetch_day)
        for i, (host, path, fetch_day) in enumerate(fetches)
    ]
    with patch.multiple(
        "lentigo.llm.url_filters",
        MAX_BROADCAST_BYTES=broadcast_bytes,
        _INTERVALS_PER_PERIOD=1,
    ):
        actual_df = run_url_filter(spark, captures, entries + entries[:20]).select(
            "page_id", "blocked", "list_name", "pattern"
        )
    expected = [
        (i, *reference_filter_decision(entries, *fetch))
        for i, fetch in enumerate(fetches)
    ]
    assert 100 < sum(row[1] for row in expected) < 500
    assert sorted_tuples(actual_df.collect()) == sorted_tuples(expected)


def test_handles_url_variants_and_edge_case_rows(spark):
    patterns = [
        "HTTP://Bad.Test/",
        "ok.test/find?q=1",
        "10.0.0.1",
        "0.0.2",
        "[::1]",
        None,
        "",
        "/path",
    ]
    entries = [(None, pattern, " Block", 1, None) for pattern in patterns] + [
        ("p", "ok.test", None, 1, None)
    ]
    blocked = [
        *(
            "bad.test",
            " https://user:pw@WWW.bad.test.:8080//x#y ",
            "//bad.test?x",
            f"http://{'a.' * 5000}bad.test",
        ),
        *(
            "http://bad.test" + "/a" * 50_000,
            "http://ok.test/find/?q=1#top",
            "http://10.0.0.1/x",
            "http://[::1]:80/",
        ),
    ]
    allowed = [
        *(
            None,
            "",
            "http://",
            "http:///bad.test",
            "http://notbad.test",
            "http://bad.test.org",
        ),
        *(
            "http://bad.test@ok.test/bad.test",
            "http://ok.test/find?q=12",
            "http://ok.test/find",
            "http://10.0.0.2",
        ),
    ]
    captures = [(None, url, 5) for url in [*blocked, *allowed] * 2]
    actual = (
        run_url_filter(spark, captures, entries)
        .select("url", "blocked", "_found")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (url, url in blocked, "extra") for _, url, _ in captures
    )


def test_normalizes_urls_and_patterns_before_matching(spark):
    patterns = [
        "a.test/ads",
        "b%61d.test",
        "c.test/x/../%7eb%c3%bcro",
        "c.test/a%2fb",
        "bücher.test",
    ]
    blocked = [
        *(
            "a.test/%61ds",
            "a.test/./ads",
            "a.test/x/../ads",
            "a.test/../../ads/.",
            "a.test/x/%2E%2e/ads/100%",
        ),
        *(
            "bad.test",
            "B%41D%2Etest",
            "c.test/~büro",
            "c.test/a%2Fb",
            "b%C3%BCcher.test",
        ),
    ]
    allowed = [
        "a.test/ads/../news",
        "a.test/ads%2Fx",
        "a.test/%2561ds",
        "a.test/.../ads",
        "c.test/a/b",
        "%.test",
    ]
    actual_df = run_url_filter(
        spark,
        [(1, url, 5) for url in blocked + allowed],
        [("p", pattern, "block", 1, None) for pattern in patterns],
    )
    assert dict(actual_df.select("url", "blocked").collect()) == {
        url: url in blocked for url in blocked + allowed
    }


def test_periods_stay_small_with_skewed_entry_timestamps(spark):
    fetched_at_expr = "timestamp_seconds(IF(id = 0, -3e8, 60 * id)) AS fetched_at"
    captures_df = spark.range(2001).selectExpr(
        "id AS page_id", "'a.test' AS url", fetched_at_expr
    )
    changelog_df = captures_df.selectExpr(
        "'p' AS list_name",
        "url AS pattern",
        "'block' AS action",
        "fetched_at AS effective_at",
    )
    with patch.object(
        url_filters, "_look_up", wraps=url_filters._look_up
    ) as lookup_spy:
        actual_df = apply_url_filters(
            captures_df, build_validity_intervals(changelog_df)
        )
    assert actual_df.where("valid_from = fetched_at").count() == 2001
    _, timeline_df, _ = lookup_spy.call_args.args
    assert max(n for _, n in timeline_df.groupBy("slot").count().collect()) <= 6


def test_interval_ends_at_next_entry_or_expiry(spark):
    changelog = [
        ("p", "a.test", "block", day(2), day(9)),
        ("p", "a.test", "remove", day(4), None),
    ]
    changelog += [
        ("p", "a.test", "block", day(6), day(8)),
        ("q", "a.test", "allow", None, None),
    ]
    intervals = (
        build_validity_intervals(create_local_df(spark, changelog, LIST_ENTRY_SCHEMA))
        .toArrow()
        .to_pylist()
    )
    expected = [
        ("p", "block", day(2), day(4)),
        ("p", "block", day(6), day(8)),
        ("q", "allow", None, None),
    ]
    assert {
        (i["list_name"], i["action"], i["valid_from"], i["valid_to"]) for i in intervals
    } == set(expected)


def test_intervals_are_contiguous_within_and_across_hours(spark):
    rng = random.Random(21)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    seconds = {
        -3601,
        -3600,
        -1,
        0,
        3599,
        3600,
        10**9,
        *rng.sample(range(-50_000, 50_000), 60),
    }
    timestamps = [
        None,
        *(epoch + timedelta(seconds=second) for second in sorted(seconds)),
    ]
    changelog = [
        (name, "a.test", "block", timestamp, None)
        for name in ("p", None)
        for timestamp in timestamps
    ]
    intervals = (
        build_validity_intervals(
            create_local_df(spark, changelog * 2, LIST_ENTRY_SCHEMA)
        )
        .toArrow()
        .to_pylist()
    )
    assert len(intervals) == len(changelog)
    expected = {
        (name, *bounds)
        for name in ("p", None)
        for bounds in pairwise([*timestamps, None])
    }
    assert {
        (i["list_name"], i["valid_from"], i["valid_to"]) for i in intervals
    } == expected


def test_hot_host_with_long_history_avoids_quadratic_join(spark):
    captures_df = spark.range(200_000).selectExpr(
        "id AS page_id", "'a.test' AS url", "timestamp_seconds(id) AS fetched_at"
    )
    action_expr = "IF(page_id % 3 = 0, 'block', 'remove') AS action"
    changelog_df = captures_df.selectExpr(
        "'p' AS list_name", "url AS pattern", action_expr, "fetched_at AS effective_at"
    )
    assert (
        apply_url_filters(captures_df, build_validity_intervals(changelog_df))
        .where("blocked = (page_id % 3 = 0)")
        .count()
        == 200_000
    )


def test_empty_tables(spark):
    assert (
        run_url_filter(spark, [], [("p", "a.test", "block", 1, None)]).collect() == []
    )
    assert [
        row.blocked
        for row in run_url_filter(spark, [(1, "http://a.test", 1)], []).collect()
    ] == [False]
