"""DuckDB reference queries for the jobs on user-supplied tables, run with their default arguments."""

from lentigo.plans.shared_sql import expand_template, median

_CATEGORIES = ("event_type", "props")
_INDICATOR_TEMPLATE = r"""IF(
    @ IN (SELECT @ FROM split WHERE dataset = 'train'), regexp_replace('@_' || @, ' |[^\pL\pN_\s\pZ]', '_', 'g'), NULL
)"""
_ZSCORE_TEMPLATE = """IF(bool_or(isinf(value)) OVER per_@, NULL,
    (finite - favg(finite) OVER per_@) / (stddev_samp(finite) OVER per_@ + 1e-5)) AS value_@_norm"""
_IMPUTE_INFINITY_TEMPLATE = f"IF(dataset = 'test' AND isinf(@), (SELECT {median('@')} FROM derived WHERE dataset = 'test'), @) AS @"

FITTED_FEATURE_SPEC = f"""
    WITH split AS (SELECT *, IF(ts < '2024-01-21', 'train', 'test') AS dataset FROM events),
    clean AS (
        SELECT * REPLACE (IF(isnan(value), middle, value) AS value)
        FROM split JOIN (SELECT dataset, {median("value")} AS middle FROM split GROUP BY dataset) USING (dataset)
    ), derived AS (
        SELECT *, IF(isfinite(value), value, NULL) AS finite,
            CASE WHEN value + 1 = 0 THEN '-inf'::DOUBLE WHEN value + 1 > 0 THEN ln(value + 1) END AS log_value
        FROM clean
    )
    SELECT dataset, event_id, user_id, {expand_template(_IMPUTE_INFINITY_TEMPLATE, ["value", "log_value"])},
        {expand_template(_ZSCORE_TEMPLATE, ["user", "user_type"])}, {expand_template("count(*) OVER per_@ AS count_per_@", ["user", "user_type"])},
        (SELECT {expand_template("count(DISTINCT @)", _CATEGORIES, " + ")} FROM split WHERE dataset = 'train')::INT
            AS n_indicators,
        list_filter([{expand_template(_INDICATOR_TEMPLATE, _CATEGORIES)}], lambda name: name IS NOT NULL) AS indicators
    FROM derived
    WINDOW per_user AS (PARTITION BY dataset, user_id), per_user_type AS (PARTITION BY dataset, user_id, event_type)
"""

SPARSE_FEATURE_VECTORS = """
    WITH split AS (SELECT *, IF(o_orderdate < '1999-01-01', 'train', 'test') AS dataset FROM orders),
    cells AS (
        SELECT o_orderkey, dataset, unnest(range(3)) AS column_no,
            unnest([o_custkey::VARCHAR, o_orderstatus, o_orderpriority]) AS category
        FROM split
    ), vocabulary AS (
        SELECT *, (row_number() OVER (ORDER BY column_no, category))::INT AS place
        FROM (SELECT DISTINCT column_no, category FROM cells WHERE dataset = 'train' AND category IS NOT NULL)
    ), listed AS (
        SELECT o_orderkey, list(place ORDER BY place) AS places, list(entry ORDER BY place) AS held FROM (
            SELECT o_orderkey, place, 1::DOUBLE AS entry FROM cells JOIN vocabulary USING (column_no, category)
            UNION ALL
            SELECT o_orderkey, 0, nullif(o_totalprice, 'NaN'::DOUBLE) FROM orders WHERE o_totalprice IS DISTINCT FROM 0
        ) GROUP BY o_orderkey
    )
    SELECT o_orderkey, dataset, (SELECT count(*) + 1 FROM vocabulary)::INT AS n_features,
        coalesce(places, []) AS indices, coalesce(held, []) AS entries
    FROM split LEFT JOIN listed USING (o_orderkey)
"""
