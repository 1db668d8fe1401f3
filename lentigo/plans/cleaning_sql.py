"""DuckDB reference queries for the cleaning jobs."""

from lentigo.features import ROW_FEATURES
from lentigo.plans.features_sql import RAW_FEATURES, NAN_IMPUTED_LESIONS
from lentigo.plans.shared_sql import (
    LESIONS,
    TEST,
    TRAIN,
    expand_template,
    median,
    nan_to_null,
)
from lentigo.schema import LESION_SCHEMA, NUMERIC_COLUMNS

SENTINEL_TO_NULL = f"""
    SELECT 'train' AS dataset, image_id, parsed.age_approx, CASE
        WHEN parsed.age_approx IS NOT NULL THEN 'ok'
        WHEN coalesce(stored.age_approx, 'NA') = 'NA' THEN 'missing' ELSE 'invalid' END AS status
    FROM {TRAIN} parsed JOIN train_metadata stored USING (image_id)
    UNION ALL
    SELECT 'test', image_id, age_approx, IF(age_approx IS NULL, 'missing', 'ok') FROM test_metadata
"""

COLUMN_MEDIANS = f"""
    SELECT dataset, column_name, count(*) FILTER (NOT isnan(value)) AS n_values, count(*) - count(value) AS n_null,
        count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (isinf(value)) AS n_infinite,
        {median("value")} AS median
    FROM (
        SELECT dataset, unnest([{expand_template("'@'", NUMERIC_COLUMNS)}]) AS column_name,
            unnest([{expand_template("@", NUMERIC_COLUMNS)}]) AS value
        FROM {LESIONS}
    ) GROUP BY ALL
"""

FILL_NAN_MEDIAN = f"""
    SELECT dataset, image_id, {expand_template("filled.@", NUMERIC_COLUMNS)},
        {expand_template("IF(isnan(stored.@), 1, 0)", NUMERIC_COLUMNS, " + ")} AS n_filled
    FROM {NAN_IMPUTED_LESIONS} filled JOIN {LESIONS} stored USING (dataset, image_id)
"""

FILL_INF_MEDIAN = f"""
    WITH cells AS (
        SELECT image_id, unnest([{expand_template("'@'", ROW_FEATURES)}]) AS feature, unnest([{expand_template("@", ROW_FEATURES)}]) AS value
        FROM {RAW_FEATURES} WHERE dataset = 'test'
    )
    SELECT image_id, feature, sign(value)::INT AS sign, new_value
    FROM cells JOIN (SELECT feature, {median("value")} AS new_value FROM cells GROUP BY ALL) USING (feature)
    WHERE isinf(value)
"""

IMPUTE_WITH_TRAIN_MEDIANS = f"""
    WITH medians AS MATERIALIZED (
        SELECT {expand_template(f"coalesce({median('IF(isfinite(@), @, NULL)')}, 0) AS @", NUMERIC_COLUMNS)} FROM {TRAIN}
    )
    SELECT image_id, {expand_template("IF(isfinite(test.@), test.@, (SELECT medians.@ FROM medians)) AS @", NUMERIC_COLUMNS)},
        {expand_template("IF(isfinite(test.@), 0, 1)", NUMERIC_COLUMNS, " + ")} AS n_filled
    FROM {TEST} test
"""

ALIGN_TEST_SCHEMA = f"""
    SELECT {expand_template("@", LESION_SCHEMA.names)}
    FROM (SELECT * REPLACE ({expand_template(nan_to_null("@") + " AS @", NUMERIC_COLUMNS)}), '0' AS review_note FROM {TEST})
"""
