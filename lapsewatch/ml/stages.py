"""``pyspark.ml`` wrappers for the classifiers, for use in a ``Pipeline`` or a ``CrossValidator``."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import DataFrame

from lapsewatch.functions.sql import column
from lapsewatch.ml.base import Candidate, RiskModel
from lapsewatch.ml.encoding import InputColumns
from lapsewatch.ml.search import fit_model
from lapsewatch.ml.store import load_model, save_model
from lapsewatch.schema import CATEGORICAL_COLUMNS, KEY, LABEL, NUMERIC_INPUTS
from lapsewatch.sources.storage import materialize


class RiskClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes, encodes and scales raw columns, then fits one of the four classifier families."""

    family = Param(
        Params._dummy(), "family", "logistic, tree, knn or svm", TypeConverters.toString
    )
    scaler = Param(
        Params._dummy(),
        "scaler",
        "standard, minmax, robust or none",
        TypeConverters.toString,
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "greatest depth of a tree", TypeConverters.toInt
    )
    maxFeatures = Param(
        Params._dummy(),
        "maxFeatures",
        "inputs drawn for each split",
        TypeConverters.toInt,
    )
    neighbors = Param(
        Params._dummy(), "neighbors", "neighbours that vote", TypeConverters.toInt
    )
    c = Param(
        Params._dummy(),
        "c",
        "weight of the loss against the penalty",
        TypeConverters.toFloat,
    )
    categoricalCols = Param(
        Params._dummy(), "categoricalCols", "text inputs", TypeConverters.toListString
    )
    numericCols = Param(
        Params._dummy(), "numericCols", "numeric inputs", TypeConverters.toListString
    )
    labelCol = Param(
        Params._dummy(),
        "labelCol",
        "label that is true or 1 for decline",
        TypeConverters.toString,
    )
    keyCol = Param(
        Params._dummy(), "keyCol", "unique integer key", TypeConverters.toString
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            family="logistic",
            scaler="minmax",
            maxDepth=4,
            maxFeatures=4,
            neighbors=6,
            c=1.0,
        )
        self._setDefault(
            categoricalCols=list(CATEGORICAL_COLUMNS),
            numericCols=list(NUMERIC_INPUTS),
            labelCol=LABEL,
            keyCol=KEY,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "RiskClassificationModel":
        get_param = self.getOrDefault
        candidate = Candidate(
            *map(
                get_param,
                ("family", "scaler", "maxDepth", "maxFeatures", "neighbors", "c"),
            )
        )
        input_cols = InputColumns(
            get_param("categoricalCols"), get_param("numericCols")
        )
        train_df = dataset.select(
            column(get_param("keyCol")).alias(KEY),
            column(get_param("labelCol")).cast("boolean").alias(LABEL),
            *map(column, [*input_cols.categorical, *input_cols.numeric]),
        )
        return RiskClassificationModel(
            fit_model(materialize(train_df), candidate, input_cols)
        )


class RiskClassificationModel(Model, MLReadable, MLWritable):
    """Adds a ``risk`` column to raw rows. ``fitted`` exposes the underlying model for explanations."""

    def __init__(self, fitted: RiskModel):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)

    def write(self) -> "_Writer":
        return _Writer(self)

    @classmethod
    def read(cls) -> "_Reader":
        return _Reader()


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.fitted, f"{path}/model")


class _Reader(MLReader):
    def load(self, path: str) -> RiskClassificationModel:
        return RiskClassificationModel(load_model(self.sparkSession, f"{path}/model"))
