"""DuckDB reference queries for the blending jobs."""

from lentigo.plans.shared_sql import CURRENT_SCORES, expand_template
from lentigo.schema import FAMILIES

MODEL_MEAN = f"""
    SELECT image_id, pattern, family, count(*)::INT AS n_models, avg(score) AS score FROM {CURRENT_SCORES} GROUP BY ALL
"""

FAMILY_BLEND = f"""
    SELECT *, (lgb_score + xgb_score + catb_score) / 3 AS score FROM (
        SELECT image_id, pattern, sum(n_models)::INT AS n_models,
            {expand_template("max(score) FILTER (family = '@') AS @_score", FAMILIES)}
        FROM ({MODEL_MEAN}) GROUP BY ALL
    )
"""

PATTERN_BLEND = f"""
    SELECT *, (pattern_1 + pattern_2) / 2 AS target, pattern_1 + pattern_2 IS NOT NULL AS complete FROM (
        SELECT image_id, {expand_template("max(score) FILTER (pattern = @) AS pattern_@", "12")} FROM ({FAMILY_BLEND}) GROUP BY ALL
    )
"""

FAMILY_AGREEMENT = f"""
    WITH members AS (SELECT image_id, pattern || '_' || family AS member, score FROM ({MODEL_MEAN}))
    SELECT a.member AS member_a, b.member AS member_b, count(*) AS n_lesions,
        avg(abs(a.score - b.score)) AS mean_abs_diff,
        IF(count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1, corr(a.score, b.score), NULL) AS correlation
    FROM members a JOIN members b ON a.image_id = b.image_id AND a.member < b.member GROUP BY ALL
"""

OOF_UNION = f"""
    WITH scored AS (
        SELECT image_id, count(*) AS n_scores, count(DISTINCT fold) AS n_folds, min(fold) AS fold
        FROM {CURRENT_SCORES} GROUP BY ALL
    ), split AS (
        SELECT lesions.patient_id FROM train_metadata lesions JOIN {CURRENT_SCORES} USING (image_id)
        GROUP BY lesions.patient_id HAVING count(DISTINCT fold) > 1
    )
    SELECT image_id, patient_id, target, coalesce(n_scores, 0) AS n_scores, coalesce(n_folds, 0)::INT AS n_folds, fold,
        CASE WHEN target IS NULL THEN 'unknown_lesion' WHEN fold IS NULL THEN 'unscored'
            WHEN n_folds > 1 THEN 'repeated'
            WHEN patient_id IN (FROM split) THEN 'patient_split' ELSE 'ok' END AS status
    FROM train_metadata FULL JOIN scored USING (image_id)
"""
