"""DuckDB reference queries for the image model evaluation jobs."""

from lentigo.plans.shared_sql import CURRENT_LOGITS, partial_auc_sql

EPOCH_METRICS = f"""
    SELECT pattern, fold, epoch, phase, n_rows, n_positives, loss, pauc
    FROM {partial_auc_sql(CURRENT_LOGITS, "pattern, fold, epoch, phase")} JOIN (
        SELECT pattern, fold, epoch, phase, avg(IF(error > 40, error, ln(1 + exp(least(error, 40))))) AS loss
        FROM (SELECT *, IF(target = 1, -score, score) AS error FROM {CURRENT_LOGITS}) GROUP BY ALL
    ) USING (pattern, fold, epoch, phase)
"""

BEST_EPOCH = f"""
    WITH valid AS (SELECT * FROM ({EPOCH_METRICS}) WHERE phase = 'valid'),
    best AS (
        SELECT DISTINCT ON (pattern, fold) pattern, fold, epoch AS best_epoch, pauc AS best_pauc FROM valid
        QUALIFY pauc >= max(pauc) OVER (PARTITION BY pattern, fold) - 1e-9 ORDER BY epoch
    ), final AS (
        SELECT DISTINCT ON (pattern, fold) pattern, fold, epoch AS last_epoch, pauc AS last_pauc,
            (count(*) OVER (PARTITION BY pattern, fold))::INT AS n_epochs
        FROM valid ORDER BY epoch DESC
    )
    SELECT pattern, fold, n_epochs, best_epoch, best_pauc, last_epoch, last_pauc
    FROM final LEFT JOIN best USING (pattern, fold)
"""

EPOCH_COUNT_CHOICE = f"""
    WITH epochs AS (
        SELECT pattern, epoch, count(*)::INT AS n_folds, avg(pauc) AS mean_pauc, min(pauc) AS min_pauc,
            stddev_samp(pauc) AS std_pauc, avg(loss) AS mean_loss
        FROM ({EPOCH_METRICS}) WHERE phase = 'valid' AND pauc IS NOT NULL GROUP BY ALL
    ), complete AS (SELECT * FROM epochs QUALIFY n_folds = max(n_folds) OVER (PARTITION BY pattern)),
    best AS (SELECT * FROM complete QUALIFY mean_pauc >= max(mean_pauc) OVER (PARTITION BY pattern) - 1e-9)
    SELECT *, epoch = (SELECT min(epoch) FROM best WHERE best.pattern = epochs.pattern) AS chosen FROM epochs
"""

OOF_SCORE_SINK = f"""
    SELECT pattern, fold, image_id, max(probability) FILTER (epoch = last_epoch) AS y_pred_img,
        max(probability) FILTER (epoch = best_epoch) AS best_y_pred_img
    FROM (SELECT *, 1 / (1 + exp(least(-score, 700))) AS probability FROM {CURRENT_LOGITS})
        JOIN ({BEST_EPOCH}) USING (pattern, fold)
    WHERE phase = 'valid' AND (epoch = last_epoch OR epoch = best_epoch) GROUP BY ALL
"""

STACK_OOF_SCORES = f"""
    SELECT image_id, patient_id, target, fold AS score_fold, y_pred_img, best_y_pred_img
    FROM train_metadata LEFT JOIN (
        SELECT DISTINCT ON (image_id) * FROM ({OOF_SCORE_SINK}) WHERE pattern = 1 ORDER BY fold
    ) USING (image_id)
"""
