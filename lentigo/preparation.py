"""MLlib stage that applies the feature preparation in ``lentigo.features`` to any DataFrame of grouped rows.

It can be chained with other stages in a ``Pipeline``, and saved and reloaded together with them.
"""

from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from lentigo.features import FeatureSpec, Repairs
from lentigo.operators.cleaning import parse_number
from lentigo.operators.frames import create_local_df
from lentigo.operators.group_stats import count_names
from lentigo.operators.skew import HotGroups, null_safe_group_key
from lentigo.operators.sparse import SparseEncoding
from lentigo.schema import KeyColumns
from lentigo.session import run_concurrently
from lentigo.sources.outputs import OutputFolder
from lentigo.workspace import materialize


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PreparationParams(HasOutputCol):
    idCol = _make_param(
        "idCol", "the column that names a row; it may repeat", TypeConverters.toString
    )
    groupCol = _make_param(
        "groupCol",
        "the column within whose values rows are compared",
        TypeConverters.toString,
    )
    groupName = _make_param(
        "groupName",
        "what the group is called in the names of features",
        TypeConverters.toString,
    )
    numberCols = _make_param(
        "numberCols",
        "the numbers to clean, keep and standardise",
        TypeConverters.toListString,
    )
    formulaCols = _make_param(
        "formulaCols",
        "further numbers to clean for the formulas",
        TypeConverters.toListString,
    )
    formulas = _make_param(
        "formulas", "the derived features by name, as SQL over the numbers", dict
    )
    subgroupCols = _make_param(
        "subgroupCols",
        "by a tag for their features, the columns that narrow a group",
        dict,
    )
    categoryCols = _make_param(
        "categoryCols",
        "the columns to encode as indicators",
        TypeConverters.toListString,
    )
    repairInfinities = _make_param(
        "repairInfinities",
        "whether infinities become medians",
        TypeConverters.toBoolean,
    )
    missingValue = _make_param(
        "missingValue",
        "what the vector holds for a missing feature",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            groupName="group",
            numberCols=[],
            formulaCols=[],
            formulas={},
            subgroupCols={},
        )
        self._setDefault(
            categoryCols=[],
            repairInfinities=True,
            missingValue=float("nan"),
            outputCol="features",
        )
        self._set(**params)

    @property
    def spec(self) -> FeatureSpec:
        """The numeric feature specification built from the params."""
        get_param = self.getOrDefault
        group_name = self.getOrDefault("groupName")
        scopes = {group_name: None} | {
            f"{group_name}_{tag}": name
            for tag, name in get_param("subgroupCols").items()
        }
        return FeatureSpec(
            tuple(get_param("numberCols")),
            get_param("formulas"),
            scopes,
            tuple(get_param("formulaCols")),
        )


class FeaturePreparation(
    _PreparationParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits a vocabulary for categorical columns of any cardinality. Params are keyword arguments."""

    def _fit(self, dataset: DataFrame) -> "FeaturePreparationModel":
        encoding = SparseEncoding.fit(
            dataset, self.spec.names, self.getOrDefault("categoryCols")
        )
        model = FeaturePreparationModel(
            replace(encoding, vocabulary=materialize(encoding.vocabulary))
        )
        return self._copyValues(model)


class FeaturePreparationModel(_PreparationParams, Model, MLReadable, MLWritable):
    """Adds a column per numeric feature, the names of the active ``indicators``, and a sparse vector of all features.

    Imputation medians and group statistics are computed from each input DataFrame, so it must contain complete
    groups. Null keys form their own group, and duplicate rows are counted separately. For estimators that reject
    NaN, set ``missingValue``.
    """

    def __init__(self, encoding: SparseEncoding | None = None):
        super().__init__()
        self.encoding = encoding

    def features(self) -> DataFrame:
        """Return the vector ``position``, name and type of every feature."""
        spark = self.encoding.vocabulary.sparkSession
        count_cols = count_names(self.spec.scopes)
        numeric_rows = [
            (i, name, "bigint" if name in count_cols else "double")
            for i, name in enumerate(self.spec.names)
        ]
        indicators = self.encoding.vocabulary.selectExpr(
            "position", "indicator", "'int'"
        )
        return create_local_df(
            spark, numeric_rows, "position int, feature string, type string"
        ).union(indicators)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the ``vocabulary`` and ``features`` tables."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for saved models. A loaded model rereads the saved vocabulary on every transform."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get_param, spec = self.getOrDefault, self.spec
        numeric_cols = {name: parse_number(dataset, name) for name in spec.inputs}
        df = dataset.withColumns(
            numeric_cols | {"_group": null_safe_group_key(get_param("groupCol"))}
        )
        fit_repairs = (
            Repairs.for_scoring
            if get_param("repairInfinities")
            else Repairs.for_training
        )
        repairs, hot_groups = run_concurrently(
            df.sparkSession,
            lambda: fit_repairs(df, spec) if spec.inputs else Repairs({}),
            lambda: HotGroups.of_rows(df, KeyColumns(get_param("idCol"), "_group")),
        )
        encoded = self.encoding.encode(
            spec.apply(df, repairs, hot_groups), get_param("idCol")
        )
        vector = self.encoding.vector(get_param("missingValue"))
        return encoded.withColumn(self.getOutputCol(), vector).drop(
            "_group", "indices", "entries"
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        folder = OutputFolder(self.sparkSession, path)
        folder.write("vocabulary", self.instance.encoding.vocabulary, replace=False)
        folder.write("features", self.instance.features(), replace=False)
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> FeaturePreparationModel:
        model = super().load(path)
        vocabulary = OutputFolder(self.sparkSession, path).read("vocabulary")
        model.encoding = SparseEncoding(
            model.spec.names, tuple(model.getOrDefault("categoryCols")), vocabulary
        )
        return model
