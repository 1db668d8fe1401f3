"""DuckDB reference queries for the feature jobs."""

from lentigo.features import NUMERIC_FEATURES, ROW_FEATURES
from lentigo.functions.formulas import FORMULAS, PATTERN_1_ONLY
from lentigo.plans.categories_sql import INDICATOR_CELLS, ONE_HOT
from lentigo.plans.shared_sql import (
    LESIONS,
    TRAIN,
    expand_template,
    median,
    nan_to_null,
)
from lentigo.schema import (
    ALL_SCOPES,
    MEASUREMENTS,
    NUMERIC_COLUMNS,
    PATIENT_SCOPE,
    SUBGROUP_SCOPES,
)


def _ln(expr: str) -> str:
    return f"CASE WHEN {expr} = 0 THEN '-inf'::DOUBLE WHEN {expr} < 0 THEN nan ELSE ln({expr}) END"


# The formulas reference measurement columns without the tbp_lv_ prefix; d is the lesion diameter.
_SHAPE_FORMULAS = {
    "lesion_size_ratio": "minoraxismm / d",
    "lesion_shape_index": "areamm2 / perimetermm ^ 2",
    "border_complexity": "norm_border + symm_2axis",
    "shape_complexity_index": "border_complexity + lesion_shape_index",
    "perimeter_to_area_ratio": "perimetermm / areamm2",
    "area_to_perimeter_ratio": "areamm2 / perimetermm",
    "symmetry_border_consistency": "symm_2axis * norm_border",
    "consistency_symmetry_border": "symm_2axis * norm_border / (symm_2axis + norm_border)",
    "log_lesion_area": _ln("areamm2 + 1"),
    "symmetry_perimeter_interaction": "symm_2axis * perimetermm",
    "border_length_ratio": "perimetermm / (2 * pi() * pow(areamm2 / pi(), 0.5)) + IF(areamm2 < 0, nan, 0)",
    "symmetry_eccentricity_interaction": "symm_2axis * eccentricity",
    "border_complexity_normalized": "norm_border / (pow(areamm2, 0.5) + eps) + IF(areamm2 < 0, nan, 0)",
    "area_diameter_ratio": "areamm2 / (d ^ 2 + eps)",
    "area_ratio": "pi() * (d / 2) ^ 2 / areamm2",
    "weighted_area_ratio": _ln("1 + area_ratio * areamm2"),
}
_COLOR_FORMULAS = {
    "hue_contrast": "abs(h - hext)",
    "luminance_contrast": "abs(l - lext)",
    "lesion_color_difference": "sqrt(deltaa ^ 2 + deltab ^ 2 + deltal ^ 2)",
    "lesion_visibility_score": "deltalbnorm + norm_color",
    "color_consistency": "stdl / lext",
    "consistency_color": "stdl * lext / (stdl + lext)",
    "color_contrast_index": "deltaa + deltab + deltal + deltalbnorm",
    "mean_hue_difference": "(h + hext) / 2",
    "std_dev_contrast": "sqrt((deltaa ^ 2 + deltab ^ 2 + deltal ^ 2) / 3)",
    "overall_color_difference": "(deltaa + deltab + deltal) / 3",
    "color_range": "abs(l - lext) + abs(a - aext) + abs(b - bext)",
    "relative_hue_difference": "abs(h - hext) / (h + hext + eps)",
    "color_geometric_mean": "IF(l * a * b < 0, nan, (l * a * b) ^ (1 / 3))",
    "size_color_contrast_ratio": "d / deltalbnorm",
}
_TEXTURE_FORMULAS = {
    "color_uniformity": "color_std_mean / (radial_color_std_max + eps)",
    "hue_color_std_interaction": "h * color_std_mean",
    "lesion_severity_index": "(norm_border + norm_color + eccentricity) / 3",
    "color_shape_composite_index": "(color_std_mean + area_perim_ratio + symm_2axis) / 3",
    "comprehensive_lesion_index": "(area_perim_ratio + eccentricity + norm_color + symm_2axis) / 4",
    "color_variance_ratio": "color_std_mean / stdlext",
    "border_color_interaction": "norm_border * norm_color",
    "border_color_interaction_2": "norm_border * norm_color / (norm_border + norm_color)",
    "color_asymmetry_index": "radial_color_std_max * symm_2axis",
    "shape_color_consistency": "eccentricity * color_std_mean",
    "color_variation_index": "color_std_mean * radial_color_std_max",
    "tbp_lv_norm_color_per_long_diam": "norm_color / " + _ln("1 + d"),
    "norm_l": "(stdl + color_std_mean) / l",
    "norm_a": "(stdl + color_std_mean) / abs(a + eps)",
    "norm_b": "(stdl + color_std_mean) / abs(b + eps)",
}
_AGE_POSITION_FORMULAS = {
    "position_distance_3d": "sqrt(x ^ 2 + y ^ 2 + z ^ 2)",
    "lesion_orientation_3d": "atan2(y, x)",
    "volume_approximation_3d": "areamm2 * sqrt(x ^ 2 + y ^ 2 + z ^ 2)",
    "lesion_flatness": "sqrt(x ^ 2 + y ^ 2) / (z + eps)",
    "size_age_interaction": "d * age",
    "normalized_lesion_size": "d / age",
    "clin_size_long_diam_mm_per_age": "d / age",
    "age_normalized_nevi_confidence_2": "sqrt(d ^ 2 + age ^ 2)",
    "age_size_symmetry_index": "age * d * symm_2axis",
    "index_age_size_symmetry": "age * areamm2 * symm_2axis",
    "area_age_ratio": "areamm2 / age",
}
_ALL_FORMULAS = (
    _SHAPE_FORMULAS | _COLOR_FORMULAS | _TEXTURE_FORMULAS | _AGE_POSITION_FORMULAS
)


def _with_derived_features(table: str) -> str:
    aliases = [
        name.removeprefix("tbp_lv_")
        for name in NUMERIC_COLUMNS
        if name.startswith("tbp_lv_")
    ]
    return f"""(
        SELECT *, {", ".join(f"{formula} AS {name}" for name, formula in _ALL_FORMULAS.items())} FROM (
            SELECT *, {expand_template("tbp_lv_@ AS @", aliases)}, clin_size_long_diam_mm AS d, age_approx AS age,
                1e-5 AS eps, 'NaN'::DOUBLE AS nan
            FROM {table}
        )
    )"""


def _window_clause(category: str | None) -> str:
    return (
        f"OVER (PARTITION BY dataset, patient_id{f', {category}' if category else ''})"
    )


def _zscore_exprs(scopes: dict) -> str:
    finite_expr = "IF(isfinite(@), @, NULL)"
    return ", ".join(
        expand_template(
            f"IF(bool_or(isinf(@)) {_window_clause(category)}, NULL, ({finite_expr} - favg({finite_expr}) {_window_clause(category)})"
            f" / (stddev_samp({finite_expr}) {_window_clause(category)} + 1e-5)) AS @_{scope}_norm",
            MEASUREMENTS,
        )
        for scope, category in scopes.items()
    )


def _impute_median(table: str, predicate: str, columns: tuple[str, ...]) -> str:
    return f"""(
        WITH cells AS MATERIALIZED {table},
            medians AS (SELECT dataset, {expand_template(median("@") + " AS @", columns)} FROM cells GROUP BY dataset)
        SELECT cells.* REPLACE ({expand_template(f"IF({predicate}(cells.@), medians.@, cells.@) AS @", columns)})
        FROM cells JOIN medians USING (dataset)
    )"""


_COUNT_EXPRS = ", ".join(
    f"count(*) {_window_clause(category)} AS count_per_{scope}"
    for scope, category in ALL_SCOPES.items()
)

DERIVE_SHAPE_FEATURES = f"SELECT image_id, {expand_template('@', _SHAPE_FORMULAS)} FROM {_with_derived_features(TRAIN)}"
DERIVE_COLOR_FEATURES = f"SELECT image_id, {expand_template('@', _COLOR_FORMULAS)} FROM {_with_derived_features(TRAIN)}"
DERIVE_TEXTURE_FEATURES = f"SELECT image_id, {expand_template('@', _TEXTURE_FORMULAS)} FROM {_with_derived_features(TRAIN)}"
DERIVE_AGE_POSITION_FEATURES = f"SELECT image_id, {expand_template('@', _AGE_POSITION_FORMULAS)} FROM {_with_derived_features(TRAIN)}"
DERIVE_FEATURES = f"SELECT image_id, combined_anatomical_site, {expand_template('@', FORMULAS)} FROM {_with_derived_features(TRAIN)}"

GROUP_ZSCORE = (
    f"SELECT image_id, patient_id, {_zscore_exprs(PATIENT_SCOPE)} FROM {TRAIN}"
)
SUBGROUP_ZSCORE = (
    f"SELECT image_id, patient_id, {_zscore_exprs(SUBGROUP_SCOPES)} FROM {TRAIN}"
)
GROUP_COUNTS = f"SELECT image_id, patient_id, {_COUNT_EXPRS} FROM {TRAIN}"

UNUSUAL_LESIONS = f"""
    WITH sizes AS (
        SELECT image_id, [{expand_template("abs(@_patient_norm)", MEASUREMENTS)}] AS sizes FROM ({GROUP_ZSCORE})
    ), odd AS (
        SELECT patient_id, image_id, target, list_avg(sizes) AS oddness, list_count(sizes)::INT AS n_used,
            count(*) OVER (PARTITION BY patient_id) AS n_lesions
        FROM sizes JOIN train_metadata USING (image_id)
    )
    SELECT patient_id,
        (row_number() OVER (PARTITION BY patient_id ORDER BY round(oddness, 6) DESC, image_id))::INT AS place,
        image_id, target, oddness, n_used, n_lesions
    FROM odd WHERE n_used > 0 QUALIFY place <= 3
"""

# Intermediate stages of the feature table, covering both train and test.
NAN_IMPUTED_LESIONS = _impute_median(LESIONS, "isnan", NUMERIC_COLUMNS)
RAW_FEATURES = f"""(
    SELECT * REPLACE ({expand_template(nan_to_null("@") + " AS @", FORMULAS)}), {_zscore_exprs(ALL_SCOPES)}, {_COUNT_EXPRS}
    FROM {_with_derived_features(NAN_IMPUTED_LESIONS)}
)"""
_FEATURES = f"""(
    WITH unrepaired AS MATERIALIZED {RAW_FEATURES}
    SELECT * FROM unrepaired WHERE dataset = 'train'
    UNION ALL
    SELECT * FROM {_impute_median("(FROM unrepaired WHERE dataset = 'test')", "isinf", ROW_FEATURES)}
)"""
FEATURE_CELLS = f"""(
    SELECT dataset, image_id, unnest([{expand_template("'@'", NUMERIC_FEATURES)}]) AS feature,
        unnest([{expand_template("@::DOUBLE", NUMERIC_FEATURES)}]) AS value
    FROM {_FEATURES}
)"""

FEATURE_GENERATION = f"""
    SELECT dataset, image_id, patient_id, target, {expand_template("@", NUMERIC_FEATURES)}, coalesce(indicators, []) AS indicators
    FROM {_FEATURES} LEFT JOIN (
        SELECT dataset, image_id, list(indicator ORDER BY position) AS indicators
        FROM {INDICATOR_CELLS} WHERE bit = 1 GROUP BY ALL
    ) USING (dataset, image_id)
"""

FEATURE_HEALTH_REPORT = f"""
    SELECT dataset, feature, count(*) - count(value) AS n_null, count(*) FILTER (isinf(value)) AS n_infinite,
        count(finite) AS n_finite, min(finite) AS min_value, max(finite) AS max_value,
        avg(finite) AS mean_value, stddev_samp(finite) AS std_value
    FROM (SELECT *, IF(isfinite(value), value, NULL) AS finite FROM {FEATURE_CELLS}) GROUP BY ALL
"""

SELECT_FEATURES = f"""
    SELECT image_id, pattern, len(features)::INT AS n_features,
        (len(features) - list_count(features))::INT AS n_missing, features
    FROM (
        SELECT image_id, unnest([1, 2]) AS pattern, unnest([
            [{expand_template("@::DOUBLE", NUMERIC_FEATURES)}] || bits::DOUBLE[],
            [{expand_template("@::DOUBLE", (name for name in NUMERIC_FEATURES if name not in PATTERN_1_ONLY))}] || bits::DOUBLE[]
        ]) AS features
        FROM {_FEATURES} JOIN ({ONE_HOT}) USING (dataset, image_id) WHERE dataset = 'test'
    )
"""
