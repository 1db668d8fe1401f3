"""DuckDB reference queries for the categorical encoding jobs."""

from lentigo.plans.shared_sql import LESIONS, expand_template
from lentigo.schema import CATEGORICAL_COLUMNS

CATEGORY_CELLS = f"""(
    SELECT dataset, image_id, patient_id, unnest([{expand_template("'@'", CATEGORICAL_COLUMNS)}]) AS column_name,
        unnest(range(5)) AS column_order, unnest([{expand_template("@", CATEGORICAL_COLUMNS)}]) AS category
    FROM {LESIONS}
)"""

CATEGORY_VOCABULARY = rf"""
    SELECT column_name, category,
        (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS ordinal,
        (row_number() OVER (ORDER BY column_order, category) - 1)::INT AS position,
        n_lesions, indicator, count(*) OVER (PARTITION BY lower(indicator)) > 1 AS collides
    FROM (
        SELECT column_name, column_order, category, count(*) AS n_lesions,
            regexp_replace(column_name || '_' || category, ' |[^\pL\pN_\s\pZ]', '_', 'g') AS indicator
        FROM {CATEGORY_CELLS} WHERE dataset = 'train' AND category IS NOT NULL GROUP BY ALL
    )
"""

# One-hot values in long format: one row per lesion and indicator.
INDICATOR_CELLS = f"""(
    SELECT dataset, image_id, position, indicator, (cells.category IS NOT DISTINCT FROM known.category)::INT AS bit
    FROM {CATEGORY_CELLS} cells JOIN ({CATEGORY_VOCABULARY}) known USING (column_name)
)"""

CATEGORY_CODES = f"""
    WITH known AS ({CATEGORY_VOCABULARY})
    SELECT dataset, image_id, combined_anatomical_site,
        {expand_template("(SELECT ordinal FROM known WHERE column_name = '@' AND category = @) AS @_code", CATEGORICAL_COLUMNS)}
    FROM {LESIONS}
"""

ONE_HOT = f"""
    SELECT dataset, image_id, coalesce(list(bit ORDER BY position) FILTER (bit IS NOT NULL), []) AS bits,
        coalesce(sum(bit), 0)::INT AS n_set
    FROM {LESIONS} LEFT JOIN {INDICATOR_CELLS} USING (dataset, image_id) GROUP BY ALL
"""

UNSEEN_CATEGORY_REPORT = f"""
    SELECT column_name, category, count(*) AS n_lesions, count(DISTINCT patient_id) AS n_patients,
        count(*) / (SELECT count(*) FROM test_metadata) AS share
    FROM {CATEGORY_CELLS} WHERE category IS NOT NULL GROUP BY column_name, category HAVING bool_and(dataset = 'test')
"""
