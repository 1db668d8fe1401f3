"""Column definitions for the lesion tables and dimensions of the model grid."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class KeyColumns:
    """Names of the row ID, group key and binary label columns. All three must be non-null."""

    row: str = "image_id"
    group: str = "patient_id"
    label: str = "target"


LESION_KEYS = KeyColumns()

AGE = "age_approx"
CLINIC = "attribution"
COMBINED_SITE = "combined_anatomical_site"
IMAGE_SCORE = "y_pred_img"
BEST_IMAGE_SCORE = "best_y_pred_img"

# Raw numeric features, in model input order.
MEASUREMENTS = (
    AGE,
    "clin_size_long_diam_mm",
    "tbp_lv_a",
    "tbp_lv_aext",
    "tbp_lv_b",
    "tbp_lv_bext",
    "tbp_lv_c",
    "tbp_lv_cext",
    "tbp_lv_h",
    "tbp_lv_hext",
    "tbp_lv_l",
    "tbp_lv_lext",
    "tbp_lv_areamm2",
    "tbp_lv_area_perim_ratio",
    "tbp_lv_color_std_mean",
    "tbp_lv_deltaa",
    "tbp_lv_deltab",
    "tbp_lv_deltal",
    "tbp_lv_deltalb",
    "tbp_lv_deltalbnorm",
    "tbp_lv_eccentricity",
    "tbp_lv_minoraxismm",
    "tbp_lv_norm_border",
    "tbp_lv_perimetermm",
    "tbp_lv_radial_color_std_max",
    "tbp_lv_stdl",
    "tbp_lv_stdlext",
    "tbp_lv_x",
    "tbp_lv_y",
    "tbp_lv_z",
)
FORMULA_INPUTS = (*MEASUREMENTS, "tbp_lv_norm_color", "tbp_lv_symm_2axis")
NUMERIC_COLUMNS = (*FORMULA_INPUTS, "tbp_lv_nevi_confidence", "tbp_lv_symm_2axis_angle")

STRING_COLUMNS = (
    "sex",
    "anatom_site_general",
    "tbp_tile_type",
    "tbp_lv_location",
    "tbp_lv_location_simple",
    CLINIC,
)
CATEGORICAL_COLUMNS = (
    "tbp_tile_type",
    "tbp_lv_location",
    "tbp_lv_location_simple",
    CLINIC,
    COMBINED_SITE,
)

# Grouping scopes for group statistics: lesions are grouped either by patient alone, or by patient
# and one additional column.
PATIENT_SCOPE = {"patient": None}
SUBGROUP_SCOPES = {
    "patient_ttype": "tbp_tile_type",
    "patient_loc": "tbp_lv_location",
    "patient_locsim": "tbp_lv_location_simple",
    "patient_attr": CLINIC,
}
ALL_SCOPES = PATIENT_SCOPE | SUBGROUP_SCOPES

# Schema of a cleaned, labelled lesion. The column order matches the training table and incoming CSV files.
LESION_SCHEMA = StructType(
    [
        StructField("image_id", StringType()),
        StructField("patient_id", StringType()),
        StructField("target", IntegerType()),
        StructField(AGE, DoubleType()),
        *(StructField(name, StringType()) for name in STRING_COLUMNS),
        *(StructField(name, DoubleType()) for name in NUMERIC_COLUMNS if name != AGE),
        StructField("review_note", StringType()),
    ]
)

MISSING_TEXT = "NA"
UNLABELLED = -1

SEED = 42
SPLIT_SEEDS = (42, 43, 44, 45, 46)
PATTERNS = (1, 2)
FAMILIES = ("lgb", "xgb", "catb")
N_FOLDS = 5
N_SETS = 10
N_EPOCHS = 20
NEGATIVE_CAP = 50
DEBUG_ROWS = 10_000


def validate_pattern(pattern: int) -> int:
    """Validate and return ``pattern``, which selects the augmentation recipe and the feature list."""
    if pattern not in PATTERNS:
        raise ValueError(f"pattern must be one of {PATTERNS}, not {pattern!r}")
    return pattern
