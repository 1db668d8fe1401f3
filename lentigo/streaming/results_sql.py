"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from lentigo.plans.blending_sql import PATTERN_BLEND
from lentigo.plans.ingest_sql import CSV_SCAN
from lentigo.plans.shared_sql import (
    CURRENT_SCORES,
    expand_template,
    median,
    nan_to_null,
)
from lentigo.schema import MEASUREMENTS, NUMERIC_COLUMNS
from lentigo.sources.csv_files import STATUSES

DELIVERY_COUNTS = f"""
    SELECT file_name, count(*) AS n_lines, {expand_template("count(*) FILTER (status = '@') AS n_@", STATUSES)},
        count(*) FILTER (target = 1) AS n_positives
    FROM ({CSV_SCAN}) GROUP BY ALL
"""

PATIENT_STATISTICS = f"""
    SELECT patient_id, column_name, count(*) AS n_lesions, count(value) AS n_values, avg(value) AS mean_value,
        stddev_samp(value) AS std_value, max(received_at) AS last_received_at
    FROM (
        SELECT patient_id, received_at, unnest([{expand_template("'@'", MEASUREMENTS)}]) AS column_name,
            unnest([{expand_template("IF(isfinite(@), @, NULL)", MEASUREMENTS)}]) AS value
        FROM test_metadata
    ) GROUP BY ALL
"""

RUNNING_MEDIANS = f"""
    SELECT day, column_name, count(*) AS n_lesions, count({nan_to_null("value")}) AS n_values,
        {median("value")} AS median
    FROM (SELECT DISTINCT received_at::DATE AS day FROM test_metadata) JOIN (
        SELECT received_at::DATE AS since, unnest([{expand_template("'@'", NUMERIC_COLUMNS)}]) AS column_name,
            unnest([{expand_template("@::DOUBLE", NUMERIC_COLUMNS)}]) AS value
        FROM test_metadata
    ) ON since <= day GROUP BY ALL
"""

ATTACHED_IMAGES = """
    SELECT image_id, coalesce(lesion.patient_id, image.patient_id) AS patient_id,
        CASE WHEN image.received_at IS NULL THEN 'awaiting_image'
            WHEN lesion.received_at IS NULL THEN 'awaiting_metadata' ELSE 'paired' END AS status,
        octet_length(content) AS n_bytes,
        (epoch_us(image.received_at) - epoch_us(lesion.received_at)) / 1e6 AS lag_seconds
    FROM test_metadata lesion FULL JOIN test_images image USING (image_id)
"""

BLENDED_SCORES = f"""
    SELECT image_id, count(*)::INT AS n_models, target, max(logged_at) AS last_logged_at
    FROM {CURRENT_SCORES} JOIN ({PATTERN_BLEND}) USING (image_id) GROUP BY ALL
"""
