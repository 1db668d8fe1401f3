"""Build data directories with edge-case rows. All data corruption is synthetic."""

import math
import random
from pathlib import Path

from lentigo.schema import NUMERIC_COLUMNS, STRING_COLUMNS
from tests.support import copy_tables

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, -2.5)
EDGE_CASE_CHARACTERS = ("é", "é", "\U0001f600", "～")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "Back",
    "BACK",
    "a'b",
    'a"b',
    "a`b",
    "${x}",
    "a\\b",
    *EDGE_CASE_CHARACTERS,
)
EDGE_CASE_AGES = (
    None,
    "NA",
    "na",
    " 55",
    "55 ",
    "55\n",
    "",
    "5e1",
    "-5",
    ".5",
    "5.",
    "\u0665\u0665",
    "0",
    "007.50",
)


def write_edge_case_tables(source: str, target: Path) -> str:
    """Copy a data directory with shuffled, corrupted rows, assigning a third of each dataset's lesions to one patient."""
    rng = random.Random(7)

    def maybe_replace(
        row: dict, column: str, values: tuple, probability: float = 0.03
    ) -> None:
        if rng.random() < probability:
            row[column] = rng.choice(values)

    def corrupt_lesions(rows: list[dict]) -> list[dict]:
        is_train = "target" in rows[0]
        for row in rows:
            for column in NUMERIC_COLUMNS[1:-1]:
                maybe_replace(row, column, EDGE_CASE_NUMBERS)
            for column in STRING_COLUMNS:
                maybe_replace(row, column, EDGE_CASE_TEXTS, 0.08)
            maybe_replace(
                row,
                "age_approx",
                EDGE_CASE_AGES if is_train else EDGE_CASE_NUMBERS,
                0.3,
            )
            maybe_replace(row, "patient_id", ("hot patient",), 1 / 3)
            row["tbp_lv_nevi_confidence"] = rng.choice((None, math.nan))
        return rng.sample(rows, len(rows))

    def make_log_corruptor(*value_cols: str):
        def corrupt(rows: list[dict]) -> list[dict]:
            rows = list({row["record_id"]: row for row in rows}.values())
            max_record_id = max(row["record_id"] for row in rows)
            updates = [
                row | {"record_id": max_record_id + 1 + i}
                for i, row in enumerate(rng.sample(rows, len(rows) // 10))
            ]
            for row in rows + updates:
                for column in value_cols:
                    maybe_replace(
                        row, column, (*EDGE_CASE_NUMBERS, 1.0, 0.5, 1e30), 0.1
                    )
            return add_duplicates(rows + updates)

        return corrupt

    def make_table_corruptor(
        group_col: str, numeric_col: str, time_col: str, *categorical_cols: str
    ):
        def corrupt(rows: list[dict]) -> list[dict]:
            for row in rows:
                maybe_replace(row, group_col, (None, 7), 1 / 3)
                maybe_replace(row, numeric_col, EDGE_CASE_NUMBERS)
                maybe_replace(row, time_col, (None,))
                for column in categorical_cols:
                    maybe_replace(row, column, EDGE_CASE_TEXTS, 0.05)
            return rows

        return corrupt

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def corrupt_images(rows: list[dict]) -> list[dict]:
        for row in rows:
            content = row["content"] or b""
            maybe_replace(
                row,
                "content",
                (None, b"", b"not an image", content[:-1], content[:40]),
                0.1,
            )
        return rng.sample(rows, len(rows) - 3)

    return copy_tables(
        source,
        target,
        train_metadata=corrupt_lesions,
        test_metadata=corrupt_lesions,
        metadata_csv=add_duplicates,
        train_images=corrupt_images,
        test_images=corrupt_images,
        epoch_logits=make_log_corruptor("logit_0", "logit_1"),
        model_scores=make_log_corruptor("score"),
        tree_models=lambda rows: rng.sample(rows, len(rows) // 10),
        events=lambda rows: add_duplicates(
            make_table_corruptor("user_id", "value", "ts", "event_type", "props")(rows)
        ),
        orders=make_table_corruptor(
            "o_custkey",
            "o_totalprice",
            "o_orderdate",
            "o_orderstatus",
            "o_orderpriority",
        ),
    )


def write_minimal_tables(source: str, target: Path) -> str:
    """Copy a data directory, reduced to one row per table. Lesion rows keep only their non-nullable values."""
    required_cols = {
        "image_id",
        "patient_id",
        "target",
        "received_at",
        "event_id",
        "o_orderkey",
    }

    def keep_minimal_row(rows: list[dict]) -> list[dict]:
        return [
            {
                column: value
                for column, value in rows[0].items()
                if column in required_cols
            }
        ]

    transforms = dict.fromkeys(
        ["epoch_logits", "model_scores", "tree_models", "image_models"],
        lambda rows: rows[:1],
    )
    transforms |= dict.fromkeys(
        ["train_metadata", "test_metadata", "train_images", "test_images"],
        keep_minimal_row,
    )
    transforms |= dict.fromkeys(["events", "orders"], keep_minimal_row)
    return copy_tables(
        source,
        target,
        metadata_csv=lambda rows: [row for row in rows if row["line_no"] == 1],
        **transforms
    )
