"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lentigo.operators.frames import create_local_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "document",
        "position",
        "words",
        "bucket",
        "component",
        "node",
        "row",
        "cell",
        "tokens",
        "size",
        "count",
    ),
    *(
        "label",
        "score",
        "kept",
        "n_lines",
        "n_words",
        "pattern",
        "digest",
        "page",
        "a.b",
    ),
    *(
        "_value",
        "_KEY",
        "_found",
        "_salt",
        "_slices",
        "_copy",
        "_cell",
        "_rate",
        "_draw",
        "_clean",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "İstanbul ÉCOLE ß K",
    "a b c\x85d \x00 😀",
    "123 456 !?",
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(n)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(
            n_partitions
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
