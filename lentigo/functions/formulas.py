"""SQL expressions for the features derived from a single lesion's measurements, keyed by feature name."""

from lentigo.functions.ieee import atan2, cube_root, divide, ln
from lentigo.functions.sql import double

# Added to denominators that are often zero, to avoid division by zero.
EPSILON = 1e-5


def _sum_of_squares(*values: str) -> str:
    return "(" + " + ".join(f"({value}) * ({value})" for value in values) + ")"


def _euclidean_norm(*values: str) -> str:
    return f"sqrt{_sum_of_squares(*values)}"


def _mean(*values: str) -> str:
    return f"({' + '.join(values)}) / {len(values)}"


def _product_over_sum(first: str, second: str) -> str:
    return divide(f"{first} * {second}", f"{first} + {second}")


def _contrast(channel: str) -> str:
    """Return SQL for the absolute difference in a colour channel between the lesion and the surrounding skin."""
    return f"abs(tbp_lv_{channel} - tbp_lv_{channel}ext)"


_EPS = double(EPSILON)
_AGE = "age_approx"
_DIAMETER = "clin_size_long_diam_mm"
_AREA = "tbp_lv_areamm2"
_PERIMETER = "tbp_lv_perimetermm"
_AREA_PERIMETER_RATIO = "tbp_lv_area_perim_ratio"
_BORDER = "tbp_lv_norm_border"
_ASYMMETRY = "tbp_lv_symm_2axis"
_ECCENTRICITY = "tbp_lv_eccentricity"
_COLOR_VARIATION = "tbp_lv_norm_color"
_COLOR_STD = "tbp_lv_color_std_mean"
_RADIAL_COLOR_STD = "tbp_lv_radial_color_std_max"
_CONTRAST = "tbp_lv_deltalbnorm"
_DELTAS = ("tbp_lv_deltaa", "tbp_lv_deltab", "tbp_lv_deltal")

_DISTANCE = _euclidean_norm("tbp_lv_x", "tbp_lv_y", "tbp_lv_z")
_COMPACTNESS = divide(_AREA, _sum_of_squares(_PERIMETER))
_CIRCLE_TO_AREA = divide(f"pi() * {_sum_of_squares(f'{_DIAMETER} / 2')}", _AREA)
_TOTAL_COLOR_STD = f"tbp_lv_stdl + {_COLOR_STD}"

# Size, border and symmetry.
SHAPE_FORMULAS = {
    "lesion_size_ratio": divide("tbp_lv_minoraxismm", _DIAMETER),
    "lesion_shape_index": _COMPACTNESS,
    "border_complexity": f"{_BORDER} + {_ASYMMETRY}",
    "shape_complexity_index": f"{_BORDER} + {_ASYMMETRY} + {_COMPACTNESS}",
    "perimeter_to_area_ratio": divide(_PERIMETER, _AREA),
    "area_to_perimeter_ratio": divide(_AREA, _PERIMETER),
    "symmetry_border_consistency": f"{_ASYMMETRY} * {_BORDER}",
    "consistency_symmetry_border": _product_over_sum(_ASYMMETRY, _BORDER),
    "log_lesion_area": ln(f"{_AREA} + 1"),
    "symmetry_perimeter_interaction": f"{_ASYMMETRY} * {_PERIMETER}",
    "border_length_ratio": divide(_PERIMETER, f"2 * pi() * sqrt({_AREA} / pi())"),
    "symmetry_eccentricity_interaction": f"{_ASYMMETRY} * {_ECCENTRICITY}",
    "border_complexity_normalized": divide(_BORDER, f"sqrt({_AREA}) + {_EPS}"),
    "area_diameter_ratio": divide(_AREA, f"{_sum_of_squares(_DIAMETER)} + {_EPS}"),
    "area_ratio": _CIRCLE_TO_AREA,
    "weighted_area_ratio": ln(f"1 + {_CIRCLE_TO_AREA} * {_AREA}"),
}

# Hue, lightness and contrast with the surrounding skin.
COLOR_FORMULAS = {
    "hue_contrast": _contrast("h"),
    "luminance_contrast": _contrast("l"),
    "lesion_color_difference": _euclidean_norm(*_DELTAS),
    "lesion_visibility_score": f"{_CONTRAST} + {_COLOR_VARIATION}",
    "color_consistency": divide("tbp_lv_stdl", "tbp_lv_lext"),
    "consistency_color": _product_over_sum("tbp_lv_stdl", "tbp_lv_lext"),
    "color_contrast_index": " + ".join((*_DELTAS, _CONTRAST)),
    "mean_hue_difference": _mean("tbp_lv_h", "tbp_lv_hext"),
    "std_dev_contrast": f"sqrt({_sum_of_squares(*_DELTAS)} / 3)",
    "overall_color_difference": _mean(*_DELTAS),
    "color_range": " + ".join(map(_contrast, "lab")),
    "relative_hue_difference": divide(
        _contrast("h"), f"tbp_lv_h + tbp_lv_hext + {_EPS}"
    ),
    "color_geometric_mean": cube_root("tbp_lv_l * tbp_lv_a * tbp_lv_b"),
    "size_color_contrast_ratio": divide(_DIAMETER, _CONTRAST),
}

# Colour variation within the lesion and its interactions with shape.
TEXTURE_FORMULAS = {
    "color_uniformity": divide(_COLOR_STD, f"{_RADIAL_COLOR_STD} + {_EPS}"),
    "hue_color_std_interaction": f"tbp_lv_h * {_COLOR_STD}",
    "lesion_severity_index": _mean(_BORDER, _COLOR_VARIATION, _ECCENTRICITY),
    "color_shape_composite_index": _mean(_COLOR_STD, _AREA_PERIMETER_RATIO, _ASYMMETRY),
    "comprehensive_lesion_index": _mean(
        _AREA_PERIMETER_RATIO, _ECCENTRICITY, _COLOR_VARIATION, _ASYMMETRY
    ),
    "color_variance_ratio": divide(_COLOR_STD, "tbp_lv_stdlext"),
    "border_color_interaction": f"{_BORDER} * {_COLOR_VARIATION}",
    "border_color_interaction_2": _product_over_sum(_BORDER, _COLOR_VARIATION),
    "color_asymmetry_index": f"{_RADIAL_COLOR_STD} * {_ASYMMETRY}",
    "shape_color_consistency": f"{_ECCENTRICITY} * {_COLOR_STD}",
    "color_variation_index": f"{_COLOR_STD} * {_RADIAL_COLOR_STD}",
    "tbp_lv_norm_color_per_long_diam": divide(_COLOR_VARIATION, ln(f"1 + {_DIAMETER}")),
    "norm_l": divide(_TOTAL_COLOR_STD, "tbp_lv_l"),
    "norm_a": divide(_TOTAL_COLOR_STD, f"abs(tbp_lv_a + {_EPS})"),
    "norm_b": divide(_TOTAL_COLOR_STD, f"abs(tbp_lv_b + {_EPS})"),
}

# Position on the body, and size relative to patient age.
AGE_POSITION_FORMULAS = {
    "position_distance_3d": _DISTANCE,
    "lesion_orientation_3d": atan2("tbp_lv_y", "tbp_lv_x"),
    "volume_approximation_3d": f"{_AREA} * {_DISTANCE}",
    "lesion_flatness": divide(
        _euclidean_norm("tbp_lv_x", "tbp_lv_y"), f"tbp_lv_z + {_EPS}"
    ),
    "size_age_interaction": f"{_DIAMETER} * {_AGE}",
    "normalized_lesion_size": divide(_DIAMETER, _AGE),
    "clin_size_long_diam_mm_per_age": divide(_DIAMETER, _AGE),
    "age_normalized_nevi_confidence_2": _euclidean_norm(_DIAMETER, _AGE),
    "age_size_symmetry_index": f"{_AGE} * {_DIAMETER} * {_ASYMMETRY}",
    "index_age_size_symmetry": f"{_AGE} * {_AREA} * {_ASYMMETRY}",
    "area_age_ratio": divide(_AREA, _AGE),
}

# Derived features in model input order.
_MODEL_FEATURE_ORDER = (
    "lesion_size_ratio",
    "lesion_shape_index",
    "hue_contrast",
    "luminance_contrast",
    "lesion_color_difference",
    "border_complexity",
    "color_uniformity",
    "position_distance_3d",
    "perimeter_to_area_ratio",
    "area_to_perimeter_ratio",
    "lesion_visibility_score",
    "symmetry_border_consistency",
    "consistency_symmetry_border",
    "color_consistency",
    "consistency_color",
    "size_age_interaction",
    "hue_color_std_interaction",
    "lesion_severity_index",
    "shape_complexity_index",
    "color_contrast_index",
    "log_lesion_area",
    "normalized_lesion_size",
    "mean_hue_difference",
    "std_dev_contrast",
    "color_shape_composite_index",
    "lesion_orientation_3d",
    "overall_color_difference",
    "symmetry_perimeter_interaction",
    "comprehensive_lesion_index",
    "color_variance_ratio",
    "border_color_interaction",
    "border_color_interaction_2",
    "size_color_contrast_ratio",
    "age_normalized_nevi_confidence_2",
    "color_asymmetry_index",
    "volume_approximation_3d",
    "color_range",
    "shape_color_consistency",
    "border_length_ratio",
    "age_size_symmetry_index",
    "index_age_size_symmetry",
    "area_age_ratio",
    "symmetry_eccentricity_interaction",
    "border_complexity_normalized",
    "color_variation_index",
    "lesion_flatness",
    "relative_hue_difference",
    "area_diameter_ratio",
    "color_geometric_mean",
    "tbp_lv_norm_color_per_long_diam",
    "norm_l",
    "norm_a",
    "norm_b",
    "area_ratio",
    "weighted_area_ratio",
    "clin_size_long_diam_mm_per_age",
)

_ALL_FORMULAS = (
    SHAPE_FORMULAS | COLOR_FORMULAS | TEXTURE_FORMULAS | AGE_POSITION_FORMULAS
)
FORMULAS = {name: _ALL_FORMULAS[name] for name in _MODEL_FEATURE_ORDER}

# Derived features excluded from pattern 2 models.
PATTERN_1_ONLY = (
    "tbp_lv_norm_color_per_long_diam",
    "norm_l",
    "norm_a",
    "norm_b",
    "area_ratio",
    "weighted_area_ratio",
    "clin_size_long_diam_mm_per_age",
)
