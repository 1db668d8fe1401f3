"""DuckDB reference SQL for the fold assignments that use no randomness."""

FOLD_ASSIGNMENTS = """
    SELECT patient_id, [0, 1, 2, 3, 4, 4, 3, 2, 1, 0][
        (row_number() OVER (ORDER BY sum(target) DESC, count(*) DESC, patient_id) - 1) % 10 + 1
    ] AS own_fold
    FROM train_metadata GROUP BY patient_id
"""

FOLD_SPLIT = f"""
    SELECT fold, image_id, patient_id, target, IF(fold = own_fold, 'valid', 'train') AS role,
        count(*) OVER (PARTITION BY fold, fold = own_fold, target) AS n_class
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM train_metadata JOIN ({FOLD_ASSIGNMENTS}) USING (patient_id))
"""
