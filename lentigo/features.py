"""Feature engineering: transform lesion metadata into inputs for the tree models.

NaN measurements are imputed with the column median. Derived features, per-patient z-scores and counts,
and one-hot indicators for the training vocabulary are then added to each lesion. NaN results become
null. For scoring tables, a final step replaces infinities with the feature's median.

Medians and patient statistics are computed per table, so a table must contain all rows of each of its patients.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, lit, when, zip_with

from lentigo.functions import ieee, sql
from lentigo.functions.formulas import FORMULAS, PATTERN_1_ONLY
from lentigo.operators.cleaning import (
    FillValues,
    fill_cells,
    compute_infinity_medians,
    is_nan,
    compute_nan_medians,
)
from lentigo.operators.encoding import Vocabulary, cross_category
from lentigo.operators.group_stats import (
    Scopes,
    count_names,
    with_group_features,
    zscore_names,
)
from lentigo.operators.skew import HotGroups
from lentigo.operators.vectors import Vectors
from lentigo.schema import (
    ALL_SCOPES,
    CATEGORICAL_COLUMNS,
    CLINIC,
    COMBINED_SITE,
    FORMULA_INPUTS,
    MEASUREMENTS,
    validate_pattern,
)
from lentigo.session import run_concurrently
from lentigo.sources.outputs import OutputFolder


@dataclass(frozen=True)
class FeatureSpec:
    """Specification of the numeric features for a table of grouped rows.

    The features are the raw ``measurements``, the ``formulas`` computed from them and any ``further_inputs``,
    and the measurement z-scores and row count for each of the ``scopes``.
    """

    measurements: tuple[str, ...]
    formulas: Mapping[str, str]
    scopes: Scopes
    further_inputs: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        """Names of the numeric input columns."""
        return *self.measurements, *self.further_inputs

    @property
    def row_features(self) -> tuple[str, ...]:
        """Names of the row-level features, which do not depend on the group."""
        return *self.measurements, *self.formulas

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in model input order."""
        return (
            *self.row_features,
            *zscore_names(self.measurements, self.scopes),
            *count_names(self.scopes),
        )

    def derive(self, df: DataFrame) -> DataFrame:
        """Add a column for each formula, converting NaN results to null."""
        expressions = {
            name: ieee.nan_as_null(f"double({formula})")
            for name, formula in self.formulas.items()
        }
        return sql.with_expressions(df, expressions)

    def apply(
        self,
        df: DataFrame,
        fills: "Repairs",
        hot_groups: HotGroups,
        extra_df: DataFrame | None = None,
    ) -> DataFrame:
        """Impute invalid values and add all features.

        ``extra_df`` holds additional columns keyed by row id. It is joined first so that the feature columns
        are only added after the last shuffle.
        """
        imputed_df = fill_cells(df, is_nan, fills.nan)
        joined_df = (
            imputed_df
            if extra_df is None
            else imputed_df.join(extra_df, hot_groups.keys.row, "left")
        )
        stats_df = with_group_features(
            joined_df,
            self.measurements,
            self.scopes,
            hot_groups,
            measured_on=imputed_df,
        )
        return fill_cells(self.derive(stats_df), ieee.is_infinite, fills.infinity)


LESION_SPEC = FeatureSpec(
    MEASUREMENTS, FORMULAS, ALL_SCOPES, FORMULA_INPUTS[len(MEASUREMENTS) :]
)
ROW_FEATURES = LESION_SPEC.row_features
NUMERIC_FEATURES = LESION_SPEC.names
CLINIC_PREFIX = f"{CLINIC}_"


@dataclass(frozen=True)
class Repairs:
    """A table's imputation values for NaN (per measurement) and infinity (per feature)."""

    nan: FillValues
    infinity: FillValues = field(default_factory=dict)

    @classmethod
    def for_training(cls, df: DataFrame, spec: FeatureSpec = LESION_SPEC) -> "Repairs":
        """Compute fill values for NaN only. Infinities are kept because tree models can learn from them."""
        return cls(compute_nan_medians(df, spec.inputs))

    @classmethod
    def for_scoring(cls, df: DataFrame, spec: FeatureSpec = LESION_SPEC) -> "Repairs":
        """Compute fill values for NaN and infinity.

        Only row-level features can be infinite, because a group containing an infinity has null z-scores.
        """
        nan_fills = compute_nan_medians(df, spec.inputs)
        return cls(
            nan_fills,
            compute_infinity_medians(
                spec.derive(fill_cells(df, is_nan, nan_fills)), spec.row_features
            ),
        )

    def moved_since(self, previous: "Repairs") -> tuple[list[str], list[str]]:
        """Return the measurements with a new or changed NaN fill value, and the same for features and infinity."""

        def changed_columns(new: FillValues, old: FillValues) -> list[str]:
            return [name for name in new if name not in old or old[name] != new[name]]

        return changed_columns(self.nan, previous.nan), changed_columns(
            self.infinity, previous.infinity
        )


@dataclass(frozen=True)
class FeatureTable:
    """A lesion DataFrame with the precomputed statistics needed to build its feature query."""

    lesions: DataFrame
    vocabulary: Vocabulary
    repairs: Repairs
    hot: HotGroups

    @classmethod
    def for_training(
        cls, train_df: DataFrame, vocabulary_fn: Callable[[], Vocabulary] | None = None
    ) -> "FeatureTable":
        """Build the training feature table. By default, the vocabulary is fitted on ``train_df``."""
        return cls._measure(
            train_df,
            vocabulary_fn or (lambda: fit_vocabulary(train_df)),
            Repairs.for_training,
        )

    @classmethod
    def for_scoring(
        cls, lesions: DataFrame, vocabulary_fn: Callable[[], Vocabulary]
    ) -> "FeatureTable":
        """Build a feature table for scoring.

        ``vocabulary_fn`` fits or loads the training vocabulary, and runs while the statistics are computed.
        """
        return cls._measure(lesions, vocabulary_fn, Repairs.for_scoring)

    @classmethod
    def _measure(
        cls,
        lesions: DataFrame,
        vocabulary_fn: Callable[[], Vocabulary],
        fills_fn: Callable[[DataFrame], Repairs],
    ) -> "FeatureTable":
        tasks = (
            vocabulary_fn,
            lambda: fills_fn(lesions),
            lambda: HotGroups.of_rows(lesions),
        )
        return cls(lesions, *run_concurrently(lesions.sparkSession, *tasks))

    def inputs(self, pattern: int = 1) -> dict[str, str]:
        """Map a pattern's feature names to their columns, in model input order."""
        excluded = PATTERN_1_ONLY if validate_pattern(pattern) == 2 else ()
        return {
            name: name for name in NUMERIC_FEATURES if name not in excluded
        } | self.vocabulary.inputs

    def columns(self, extra_df: DataFrame | None = None) -> DataFrame:
        """Return the ids, the label if present, one column per feature, and the ``extra_df`` columns joined by id."""
        keys = [
            name
            for name in ("image_id", "patient_id", "target")
            if name in self.lesions.columns
        ]
        input_df = sql.select_columns(
            add_combined_site(self.lesions),
            [*keys, *FORMULA_INPUTS, *CATEGORICAL_COLUMNS],
        )
        return self.vocabulary.encode(
            LESION_SPEC.apply(input_df, self.repairs, self.hot, extra_df)
        )

    def vectors(
        self,
        keep_cols: Sequence[str],
        extra_df: DataFrame | None = None,
        more: Sequence[str] = (),
    ) -> Vectors:
        """Assemble vectors of all features, followed by the ``extra_df`` columns listed in ``more``."""
        inputs = self.inputs() | {name: name for name in more}
        return Vectors.assemble(self.columns(extra_df), inputs, keep_cols)


def add_combined_site(lesions: DataFrame) -> DataFrame:
    """Add the feature cross of body region and location as the fifth categorical column."""
    return lesions.withColumn(
        COMBINED_SITE, cross_category("anatom_site_general", "tbp_lv_location")
    )


def fit_vocabulary(train_df: DataFrame) -> Vocabulary:
    """Fit the category vocabulary on the training lesions."""
    return Vocabulary.fit(add_combined_site(train_df), CATEGORICAL_COLUMNS)


def no_vocabulary() -> Vocabulary:
    """Return an empty vocabulary for numeric-only feature tables, which have no limit on category cardinality."""
    return Vocabulary((), ())


def save_vocabulary(vocabulary: Vocabulary, folder: OutputFolder) -> None:
    """Save a vocabulary for later scoring."""
    folder.write_rows(
        "vocabulary",
        vocabulary.categories,
        "column_name string, category string, indicator string",
    )


def load_vocabulary(folder: OutputFolder) -> Vocabulary:
    """Load the ``vocabulary`` table saved by an earlier job."""
    return Vocabulary.of_table(folder.read("vocabulary"), CATEGORICAL_COLUMNS)


def active_indicator_names(vocabulary: Vocabulary, indicators_col: str) -> Column:
    """Return the names of the indicators set to 1, given an array column of all indicator values."""
    names = lit([entry.indicator for entry in vocabulary.categories]).cast(
        "array<string>"
    )
    return array_compact(
        zip_with(names, indicators_col, lambda name, bit: when(bit == 1, name))
    )


def add_derived_features(lesions: DataFrame) -> DataFrame:
    """Add all derived features, converting NaN results to null."""
    return LESION_SPEC.derive(lesions)
