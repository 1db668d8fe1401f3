"""DuckDB reference queries for the ingest jobs."""

from lentigo.plans.shared_sql import TRAIN, expand_template
from lentigo.schema import LESION_SCHEMA, NUMERIC_COLUMNS

_COLUMNS = ", ".join(LESION_SCHEMA.names)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_NUMBER_PATTERN = r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|inf|-inf)?"
_NAMED_FIELDS = ", ".join(
    f"fields[{index}] AS {name}"
    for index, name in enumerate(LESION_SCHEMA.names, start=1)
)
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN TRY_CAST({field.name} AS {field.dataType.simpleString()}) END AS {field.name}"
    for field in LESION_SCHEMA
)

CSV_SCAN = f"""
    WITH split AS (
        SELECT *, regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN}){{44}}') AS well_formed, [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)
        ] AS fields
        FROM (SELECT DISTINCT * FROM metadata_csv WHERE line_no <> 1)
    ), named AS (
        SELECT * REPLACE (nullif(age_approx, 'NA') AS age_approx) FROM (SELECT *, {_NAMED_FIELDS} FROM split)
    ), checked AS (
        SELECT *, CASE
            WHEN NOT well_formed THEN 'bad_shape'
            WHEN coalesce(image_id, '') = '' OR coalesce(patient_id, '') = '' THEN 'missing_key'
            WHEN target IS NULL OR target NOT IN ('0', '1') THEN 'bad_target'
            WHEN {expand_template(f"NOT regexp_full_match(@, '{_NUMBER_PATTERN}')", NUMERIC_COLUMNS, " OR ")} THEN 'bad_number'
            ELSE 'ok' END AS status
        FROM named
    )
    SELECT line_id, file_name, line_no, status, {_TYPED_FIELDS} FROM checked
"""

CSV_INFER_TYPES = f"""
    WITH split AS (
        SELECT file_name, line_no, [
            IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)
        ] AS fields
        FROM (SELECT DISTINCT * FROM metadata_csv)
        WHERE line_text <> '' AND regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})+')
    ), cells AS (
        SELECT file_name, line_no, len(fields) AS width, unnest(fields) AS text,
            (generate_subscripts(fields, 1) - 1)::INT AS position
        FROM split
    ), typed AS (
        SELECT file_name, width, position, TRY_CAST(text AS DOUBLE) AS number, CASE
            WHEN text = '' THEN NULL
            WHEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(text, '{_NUMBER_PATTERN}') THEN 'double'
            ELSE 'string' END AS kind
        FROM cells WHERE line_no <> 1
    )
    SELECT file_name, position, text AS column_name, count(typed.width) AS n_rows, count(kind) AS n_values,
        max(kind) AS file_type, coalesce(max(max(kind)) OVER (PARTITION BY text), 'string') AS merged_type,
        {expand_template("IF(max(kind) = 'string', NULL, @(number) FILTER (isfinite(number))) AS @_value", ["min", "max"])}
    FROM (FROM cells WHERE line_no = 1) LEFT JOIN typed USING (file_name, width, position)
    GROUP BY file_name, position, text
"""

IMAGE_STORE = expand_template(
    """SELECT '@' AS dataset, image_id, lesion.patient_id, octet_length(content) AS n_bytes, sha256(content) AS sha256
    FROM @_metadata lesion LEFT JOIN @_images USING (image_id)""",
    ["train", "test"],
    " UNION ALL ",
)

METADATA_UPSERT = f"""
    WITH winners AS (
        SELECT * FROM ({CSV_SCAN}) JOIN (SELECT DISTINCT line_id, sent_at FROM metadata_csv) USING (line_id)
        WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY sent_at DESC, line_id DESC) = 1
    )
    SELECT {_COLUMNS}, IF(image_id IN (SELECT image_id FROM train_metadata), 'updated', 'inserted') AS action, line_id
    FROM winners
    UNION ALL
    SELECT {_COLUMNS}, 'kept', NULL FROM {TRAIN} WHERE image_id NOT IN (SELECT image_id FROM winners)
"""

DEBUG_LIMIT = """
    SELECT (row_number() OVER (ORDER BY image_id) - 1)::INT AS position, *
    FROM train_metadata ORDER BY image_id LIMIT 10000
"""
