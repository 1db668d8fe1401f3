"""Heuristic quality filtering through a ledger of rule failures.

The texts are read once. The ledger keeps each document's measurements and one bit per rule that it
fails. A policy is a versioned choice of rules, so applying another policy, or asking what a rule
contributes, is a bit operation on the ledger. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    btrim,
    col,
    endswith,
    exists,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    named_struct,
    regexp_count,
    size,
    sort_array,
    startswith,
    struct,
    transform,
    when,
)

from lentigo.llm.expressions import (
    WHITESPACE,
    indices,
    let,
    split_lines,
    shingle_hashes,
    text_or_empty,
    extract_words,
)

# Each rule with the condition on the measurements under which a document fails it. A rule's bit is
# its place here, so rules are only ever added at the end and stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

_REPEAT_WORDS = 3
_SYMBOL = r"[#*$%&|<>]"
_LETTERLESS_WORD = r"(?:^|[\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?!\p{L})"
_BULLETS = ("-", "*", "•", "‣", "◦")
_ELLIPSES = ("...", "…")


@dataclass(frozen=True)
class QualityPolicy:
    """A document is kept unless it fails one of ``rules``."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if not self.rules or not set(self.rules) <= set(RULES):
            raise ValueError(f"a policy needs rules from {list(RULES)}")

    @property
    def mask(self) -> int:
        """The bits of its rules."""
        return sum(_rule_bitmask(rule) for rule in set(self.rules))

    def rejects(self) -> Column:
        """Whether a row of the ledger fails one of its rules."""
        return col("failures").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy("v1", ("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
        "bullet_list",
        "cut_lines",
    ),
)


def compute_quality_metrics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``, without a shuffle: its id, its measurements and the bits of ``failures``.

    Words are split at ASCII whitespace and lines at line feeds; only lines with a word count.
    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that equal an earlier one,
    and ``n_repeat_words`` the words inside any run of three that occurs at least twice.

    A null text measures 0 throughout and fails only ``too_few_words``. Rows are judged alone, so ids may
    be null or repeated. Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    text = col("text")
    lines = F.filter(split_lines(text), lambda line: btrim(line, lit(WHITESPACE)) != "")
    measurements = let(
        extract_words(text),
        lambda words: let(
            lines, lambda worded: _build_metrics_struct(text, words, worded)
        ),
    )
    measured = texts.select(col("id").alias(id_col), inline(array(measurements)))
    bits = (
        when(expr(condition), _rule_bitmask(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add or replace ``kept``, the ``policy`` that decided, and its ``failed_rules`` by name."""
    names = array(
        *(
            when(col("failures").bitwiseAND(_rule_bitmask(rule)) != 0, rule)
            for rule in policy.rules
        )
    )
    verdict = {
        "kept": ~policy.rejects(),
        "policy": lit(policy.version),
        "failed_rules": array_compact(names),
    }
    return ledger.withColumns(verdict)


def ablate_rules(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """What each rule of each policy contributes; an empty ledger gives no rows.

    ``n_failing`` documents fail the rule. ``n_rescued`` of them, with ``words_rescued`` words, fail no
    other rule of the policy, and without the rule would join the ``n_kept`` that it keeps.
    ``fails_with`` has the bits of the policy's other rules that any of them fails.
    """
    patterns = ledger.groupBy("failures").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    cases = (
        named_struct(
            *map(
                lit,
                (
                    "policy",
                    policy.version,
                    "rule",
                    rule,
                    "mask",
                    policy.mask,
                    "bit",
                    _rule_bitmask(rule),
                ),
            )
        )
        for policy in policies
        for rule in policy.rules
    )
    failed = col("failures").bitwiseAND(col("mask"))
    fails_rule = failed.bitwiseAND(col("bit")) != 0
    fails_alone = failed == col("bit")

    def total(amount: str, condition: Column) -> Column:
        return F.sum(when(condition, col(amount)).otherwise(0))

    return (
        patterns.select("*", inline(array(*cases)))
        .groupBy("policy", "rule")
        .agg(
            total("n", failed == 0).alias("n_kept"),
            total("n", fails_rule).alias("n_failing"),
            total("n", fails_alone).alias("n_rescued"),
            total("n_words", fails_alone).alias("words_rescued"),
            bit_or(when(fails_rule, failed.bitwiseXOR(col("bit"))).otherwise(0)).alias(
                "fails_with"
            ),
        )
    )


def _rule_bitmask(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    def lines_where(
        matches: Callable[[Column, Column], Column], marks: Sequence[str]
    ) -> Column:
        stripped = transform(lines, lambda line: btrim(line, lit(WHITESPACE)))
        return size(
            F.filter(
                stripped,
                lambda line: exists(lit(list(marks)), lambda mark: matches(line, mark)),
            )
        )

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            shingle_hashes(words, _REPEAT_WORDS), _count_repeated_words
        ),
        "n_lines": size(lines),
        "n_letterless_words": regexp_count(text, lit(_LETTERLESS_WORD)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_bullet_lines": lines_where(startswith, _BULLETS),
        "n_ellipsis_lines": lines_where(endswith, _ELLIPSES),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(hashes: Column) -> Column:
    """Sort the runs of words by their 64-bit hashes: a run repeats if a neighbour equals it."""

    def covered(ordered: Column) -> Column:
        def repeats(run: Column, i: Column) -> Column:
            return (run["hash"] == get(ordered, i - 1)["hash"]) | (
                run["hash"] == get(ordered, i + 1)["hash"]
            )

        starts = F.filter(ordered, repeats)["start"]
        positions = transform(
            starts, lambda start: array(*(start + i for i in range(_REPEAT_WORDS)))
        )
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(
            arrays_zip(hashes.alias("hash"), indices(size(hashes)).alias("start"))
        ),
        covered,
    )
