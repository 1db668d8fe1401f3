"""Sanitise arbitrary text into column names that are valid for every ML library and file format."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

# Python and Java patterns matching a space or anything except a Unicode letter, number, underscore or whitespace.
_INVALID_CHARS = re.compile(r" |[^\w\s]")
_INVALID_CHARS_JAVA = r" |[^\p{L}\p{N}_\p{IsWhite_Space}]"


def clean_name(name: str) -> str:
    """Replace each invalid character with an underscore and prefix a leading digit with ``col_``."""
    cleaned = _INVALID_CHARS.sub("_", name)
    return "col_" + cleaned if cleaned[:1].isdigit() else cleaned


def indicator_name(column_name: Column, category: Column) -> Column:
    """Return the sanitised name of a category's one-hot indicator column."""
    return regexp_replace(
        concat(column_name, lit("_"), category), _INVALID_CHARS_JAVA, "_"
    )


def deduplicate_names(
    names: Iterable[str], key: Callable[[str], str] = str
) -> list[str]:
    """Make names unique under ``key`` by suffixing later duplicates with ``__2``, ``__3`` and so on."""
    input_names = list(names)
    reserved_keys = set(map(key, input_names))
    names_by_key: dict[str, str] = {}
    for name in input_names:
        candidate, suffix = name, 1
        while key(candidate) in names_by_key or (
            suffix > 1 and key(candidate) in reserved_keys
        ):
            suffix += 1
            candidate = f"{name}__{suffix}"
        names_by_key[key(candidate)] = candidate
    return list(names_by_key.values())
