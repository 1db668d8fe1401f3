"""Test conversation repair against a reference search over full edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
from itertools import pairwise

import pytest

from lentigo.llm import role_edits
from lentigo.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from lentigo.llm.role_edits import (
    START,
    SurvivorPaths,
    edit_rows,
    decode_page_boundaries,
    page_moves,
    row_moves,
)
from lentigo.operators.frames import create_local_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows, group_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "User",
    "agent",
    "",
    None,
]
TEXTS = [
    "Hi.",
    "Yes!\n",
    "Why? \t",
    "Fine.",
    "Good.",
    "cut off",
    "é😀",
    "",
    " \x0b",
    None,
]


def find_min_cost_edits(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Find the minimum-cost edit sequence for (role, text, fault) rows, breaking ties lexicographically."""
    heap, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, n_processed, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (n_processed, initials[-1:]) in visited
        ):
            continue
        visited.add((n_processed, initials[-1:]))
        if n_processed == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        candidates = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in rows[n_processed : n_processed + 1]:
            candidates.append((4, "D", 1, []))
            if fault in (None, "truncated"):
                candidates.append((3 * bool(fault), "K", 1, [(role, text)]))
                candidates += [
                    (3 + 3 * bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, new_turns in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    n_processed + n_consumed,
                    turns + new_turns,
                ),
            )


def reference_repair(rows: list[tuple]) -> tuple[dict, list[tuple[str, str]]]:
    """Return the expected report and repaired turns for one conversation's (turn, role, text) rows."""
    messages = [
        row[2:]
        for row in sorted(
            (t is not None, t or 0, role or "", text or "") for t, role, text in rows
        )
    ]
    faults = []
    for index, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in messages[:index],
            "truncated": last_char not in ".!?",
        }
        faults.append(next((name for name in checks if checks[name]), None))
    cost, audit, turns = find_min_cost_edits(
        [(*row, fault) for row, fault in zip(messages, faults, strict=True)]
    )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, turns)).encode()
        ).hexdigest(),
    }, turns


def test_edits_match_reference_for_all_short_conversations():
    for codes in (
        sequence for n in range(6) for sequence in itertools.product("suaoUx", repeat=n)
    ):
        rows = [
            (
                code.lower(),
                "",
                "blank" if code == "x" else "truncated" if code.isupper() else None,
            )
            for code in codes
        ]
        assert edit_rows("".join(codes))[:2] == find_min_cost_edits(rows)[:2]


@pytest.mark.parametrize("alphabet", ["u", "ua", "ox", "suaoSUAOx", "xxxs"])
def test_paged_decoding_matches_single_pass(alphabet):
    rng = random.Random(alphabet)
    for _ in range(60):
        codes, page_size = "".join(
            rng.choices(alphabet, k=rng.randint(1, 40))
        ), rng.randint(1, 7)
        pages = ["".join(page) for page in itertools.batched(codes, page_size)]
        page_edits = [
            edit_rows(page, *bounds)
            for page, bounds in zip(
                pages, decode_page_boundaries(map(page_moves, pages)), strict=True
            )
        ]
        rows = [
            (
                code.lower(),
                "",
                "blank" if code == "x" else "truncated" if code.isupper() else None,
            )
            for code in codes
        ]
        assert (
            sum(edits.cost for edits in page_edits),
            "".join(edits.audit for edits in page_edits),
        ) == find_min_cost_edits(rows)[:2]


def test_edits_are_buffered_until_survivor_paths_merge():
    def max_pending_rows(codes: str) -> int:
        survivors = SurvivorPaths(START)
        return max(
            itertools.accumulate(
                1 - len(survivors.advance(row_moves(code))) for code in codes
            )
        )

    assert max_pending_rows("uauaxUaaua" * 2000) < 20
    # The first edits in a run of user turns depend on whether the run's length is even or odd.
    assert max_pending_rows("u" * 3000) >= 2999
    assert (
        role_edits.edit_rows("u" * 3000).audit[:3],
        role_edits.edit_rows("u" * 3001).audit[:3],
    ) == ("KRK", "KIK")


@pytest.mark.parametrize("rows_per_page", [256, 4])
def test_malformed_conversations_match_reference_repair(
    spark, monkeypatch, rows_per_page
):
    monkeypatch.setattr("lentigo.llm.conversation_repair.ROWS_PER_PAGE", rows_per_page)
    rng = random.Random(1)
    conversations = {
        conv_id: [
            (rng.choice([None, *range(-2, n)]), rng.choice(ROLES), rng.choice(TEXTS))
            for _ in range(n)
        ]
        for conv_id, n in [
            (None, 9),
            *((conv_id, rng.randint(1, 14)) for conv_id in range(120)),
        ]
    }
    conversations[-1] = [(7, "user", "Again.")] * 30 + [
        (9, "assistant", "long " * 200_000)
    ]
    conversations[-2] = [(2 * turn, "user", f"Line {turn}.") for turn in range(61)]
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    pages_df = repair_conversations(
        add_conflicting_columns(
            create_local_df(spark, rows, TURN_SCHEMA).repartition(3)
        )
    )
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }
    assert_same_rows(
        build_repair_report(pages_df),
        [{"conv_id": conv_id} | report for conv_id, (report, _) in expected.items()],
    )
    repaired = group_rows(explode_repaired_turns(pages_df), "conv_id")
    for conv_id, (_, turns) in expected.items():
        assert sorted(
            (r["turn"], (r["role"], r["text"])) for r in repaired.get(conv_id, [])
        ) == list(enumerate(turns))


def test_handles_empty_input_custom_column_names_and_string_ids(spark):
    assert (
        build_repair_report(
            repair_conversations(create_local_df(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )
    rows = [("a", -(2**63), "user", "Hi."), ("a", 2**63 - 1, "user", "Yes.")]
    chats_df = create_local_df(
        spark, rows, "chat string, n long, who string, said string"
    )
    (page,) = repair_conversations(chats_df, "chat", "n", "who", "said").collect()
    assert (page.conv_id, page.gaps, page.audit, page.turns[1].role) == (
        "a",
        None,
        "KR",
        "assistant",
    )
