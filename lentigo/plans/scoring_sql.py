"""DuckDB reference SQL for the scoring jobs that do not read images."""

from lentigo.plans.categories_sql import INDICATOR_CELLS
from lentigo.plans.features_sql import FEATURE_CELLS
from lentigo.plans.registry_sql import DEPLOYED_NODES


def _build_family_scores_sql(mask_flags: str) -> str:
    """Build a subquery that traverses every tree for every test lesion, once per element of ``mask_flags``."""
    return f"""(
        WITH RECURSIVE nodes AS MATERIALIZED {DEPLOYED_NODES},
        inputs AS MATERIALIZED (
            SELECT image_id, feature, value FROM {FEATURE_CELLS} WHERE dataset = 'test'
            UNION ALL SELECT image_id, indicator, bit FROM {INDICATOR_CELLS} WHERE dataset = 'test'
        ), walk AS (
            SELECT image_id, masked, unnest((SELECT list({{file_id: file_id, tree: tree, node: node}})
                FROM nodes WHERE node = 1), recursive := true)
            FROM (SELECT image_id, unnest({mask_flags}) AS masked FROM test_metadata)
            UNION ALL
            SELECT image_id, masked, file_id, tree, 2 * node + IF(
                coalesce(IF(masked AND feature ^@ 'attribution_', 0 * value, value) < threshold, missing_left),
                0, 1)
            FROM walk JOIN nodes USING (file_id, tree, node) LEFT JOIN inputs USING (image_id, feature)
            WHERE feature IS NOT NULL
        ), models AS (
            SELECT image_id, masked, pattern, family, file_id,
                1 / (1 + exp(-any_value(base_margin) - sum(leaf))) AS probability
            FROM walk JOIN nodes USING (file_id, tree, node) WHERE feature IS NULL GROUP BY ALL
        )
        SELECT image_id, masked, pattern, family, count(*)::INT AS n_models, avg(probability) AS score
        FROM models GROUP BY ALL
    )"""


GBT_ENSEMBLE_SCORE = (
    f"SELECT * EXCLUDE (masked) FROM {_build_family_scores_sql('[false]')}"
)

MASKED_ATTRIBUTION_SHIFT = f"""
    SELECT image_id, pattern, coalesce(attribution IN (SELECT attribution FROM train_metadata), false) AS known_clinic,
        score, masked_score
    FROM (SELECT *, unnest([1, 2]) AS pattern FROM test_metadata) LEFT JOIN (
        SELECT image_id, pattern, IF(count(*) = 6, avg(score) FILTER (NOT masked), NULL) AS score,
            IF(count(*) = 6, avg(score) FILTER (masked), NULL) AS masked_score
        FROM {_build_family_scores_sql("[false, true]")} GROUP BY ALL
    ) USING (image_id, pattern)
"""
