"""DuckDB reference queries for the evaluation jobs."""

from lentigo.plans.blending_sql import MODEL_MEAN, PATTERN_BLEND
from lentigo.plans.shared_sql import CURRENT_SCORES, partial_auc_sql

_LABELLED_SCORES = f"(SELECT * FROM {CURRENT_SCORES} JOIN (SELECT image_id, target FROM train_metadata) USING (image_id))"
_FAMILY_BLEND = """(
    avg(score) FILTER (family = 'lgb') + avg(score) FILTER (family = 'xgb') + avg(score) FILTER (family = 'catb')
) / 3"""

PARTIAL_AUC = f"SELECT * FROM {partial_auc_sql(_LABELLED_SCORES, 'pattern, family, fold, set_no')}"
POOLED_PARTIAL_AUC = (
    f"SELECT * FROM {partial_auc_sql(_LABELLED_SCORES, 'pattern, family, set_no')}"
)

CV_REPORT = f"""
    WITH blends AS (SELECT pattern, fold, image_id, target, {_FAMILY_BLEND} AS score FROM {_LABELLED_SCORES} GROUP BY ALL),
        with_pool AS (SELECT * FROM blends UNION ALL SELECT * REPLACE (-1 AS fold) FROM blends)
    SELECT * FROM {partial_auc_sql("with_pool", "pattern, fold")}
"""

BLEND_COMPARISON = f"""
    WITH choices AS (
        SELECT families, unnest(['1', '2', '1+2']) AS patterns
        FROM (SELECT unnest(['lgb', 'xgb', 'catb', 'lgb+xgb', 'lgb+catb', 'xgb+catb', 'lgb+xgb+catb']) AS families)
    ), complete AS (
        SELECT * FROM ({MODEL_MEAN}) JOIN train_metadata USING (image_id)
        QUALIFY count(*) OVER (PARTITION BY image_id) = 6
    ), blends AS (
        SELECT families, patterns, image_id, target,
            list_sum(list(score ORDER BY pattern, strpos(families, family))) / count(*) AS score
        FROM complete JOIN choices ON contains(families, family) AND contains(patterns, pattern::VARCHAR) GROUP BY ALL
    )
    SELECT families, patterns, coalesce(n_rows, 0) AS n_lesions, coalesce(n_positives, 0) AS n_positives, pauc
    FROM choices LEFT JOIN {partial_auc_sql("blends", "families, patterns")} USING (families, patterns)
"""

BAGGING_CURVE = f"""
    WITH points AS (SELECT pattern, unnest(range(1, 11))::INT AS n_sets FROM (SELECT unnest([1, 2]) AS pattern)),
    blends AS (
        SELECT pattern, n_sets, image_id, target, {_FAMILY_BLEND} AS score
        FROM {_LABELLED_SCORES} JOIN points USING (pattern) WHERE set_no < n_sets GROUP BY ALL
    )
    SELECT pattern, n_sets, coalesce(n_rows, 0) AS n_lesions, coalesce(n_positives, 0) AS n_positives, pauc
    FROM points LEFT JOIN {partial_auc_sql("blends", "pattern, n_sets")} USING (pattern, n_sets)
"""

PAUC_BY_CATEGORY = f"""
    WITH cells AS (
        SELECT patient_id, lesions.target, blend.target AS score,
            unnest(['attribution', 'tbp_tile_type', 'tbp_lv_location_simple']) AS column_name,
            unnest([attribution, tbp_tile_type, tbp_lv_location_simple]) AS category
        FROM train_metadata lesions JOIN ({PATTERN_BLEND}) blend USING (image_id) WHERE complete
    ), sizes AS (
        SELECT column_name, category, count(DISTINCT patient_id) AS n_patients, avg(score) AS mean_score
        FROM cells GROUP BY ALL
    )
    SELECT column_name, category, n_rows AS n_lesions, n_patients, n_positives, mean_score, pauc
    FROM sizes JOIN {partial_auc_sql("cells", "column_name, category")} USING (column_name, category)
"""
