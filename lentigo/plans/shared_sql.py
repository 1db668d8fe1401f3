"""Shared SQL fragments for the DuckDB reference queries.

The ``*_sql`` modules define each job's expected output as simple single-node queries that share no
code with the jobs. The jobs never run these queries; the tests compare the results of the two.
"""

from collections.abc import Iterable

TRAIN = r"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(age_approx, '[0-9]+(\.[0-9]+)?') THEN age_approx::DOUBLE END AS age_approx
    ), anatom_site_general || '_' || tbp_lv_location AS combined_anatomical_site, 'train' AS dataset
    FROM train_metadata
)"""

TEST = """(
    SELECT * REPLACE (tbp_lv_symm_2axis_angle::DOUBLE AS tbp_lv_symm_2axis_angle),
        anatom_site_general || '_' || tbp_lv_location AS combined_anatomical_site, 'test' AS dataset, 0 AS target
    FROM test_metadata
)"""

LESIONS = f"({TRAIN} UNION ALL BY NAME {TEST})"

CURRENT_SCORES = """(
    SELECT * REPLACE (score::DOUBLE AS score) FROM model_scores WHERE score >= 0 AND score <= 1
    QUALIFY row_number() OVER (PARTITION BY image_id, pattern, family, fold, set_no ORDER BY record_id DESC) = 1
)"""

CURRENT_LOGITS = """(
    SELECT *, logit_1::DOUBLE - logit_0::DOUBLE AS score
    FROM epoch_logits WHERE isfinite(logit_0) AND isfinite(logit_1)
    QUALIFY row_number() OVER (PARTITION BY image_id, pattern, fold, epoch, phase ORDER BY record_id DESC) = 1
)"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"nullif({expr}, 'NaN'::DOUBLE)"


def median(expr: str) -> str:
    """Build a median aggregate that averages the two middle values, ignoring null and NaN."""
    cleaned = nan_to_null(expr)
    return nan_to_null(
        f"(quantile_disc({cleaned}, 0.5) - quantile_disc(-{cleaned}, 0.5)) / 2"
    )


def partial_auc_sql(table: str, group_by: str) -> str:
    """Build a subquery for each group's partial ROC AUC above a TPR of 0.8, from ``score`` and ``target``."""
    return f"""(
        WITH ties AS (
            SELECT {group_by}, score, sum(target)::DOUBLE AS pos, sum(1 - target)::DOUBLE AS neg
            FROM {table} WHERE score IS NOT NULL GROUP BY ALL
        ), curve AS (
            SELECT *, neg / sum(neg) OVER whole AS width,
                (sum(pos) OVER falling - pos) / sum(pos) OVER whole - 0.8 AS low,
                sum(pos) OVER falling / sum(pos) OVER whole - 0.8 AS high
            FROM ties WINDOW whole AS (PARTITION BY {group_by}), falling AS (PARTITION BY {group_by} ORDER BY score DESC)
        )
        SELECT {group_by}, sum(pos + neg)::BIGINT AS n_rows, sum(pos)::BIGINT AS n_positives,
            CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(width * CASE
                WHEN high <= 0 THEN 0 WHEN low >= 0 THEN (low + high) / 2 ELSE high * high / (high - low) / 2 END)
            END AS pauc
        FROM curve GROUP BY {group_by}
    )"""
