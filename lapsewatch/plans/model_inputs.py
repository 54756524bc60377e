"""Jobs that split, impute, encode and scale model inputs."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.ml import preprocessing
from lapsewatch.operators.cleaning import drop_duplicates
from lapsewatch.operators.splitting import StratifiedSplit
from lapsewatch.plans import preparation
from lapsewatch.schema import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_INPUTS,
    PROFILE_INPUTS,
)
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 75/25 train/test split of active shoppers, stratified by label."""
    return _assign_splits(spark, data_dir).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shopper in the training set to one of five stratified folds."""
    return _assign_splits(spark, data_dir).filter("NOT is_test").drop("is_test")


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in profile updates with the modes of existing profiles."""
    counts = preprocessing.category_counts(
        preparation.distinct_profiles(spark, data_dir), CATEGORICAL_COLUMNS
    )
    updates = _read_distinct_updates(spark, data_dir).select(
        "update_id", *CATEGORICAL_COLUMNS
    )
    return preprocessing.impute(updates, preprocessing.learn_modes(counts))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode profile updates using the categories found in existing profiles."""
    counts = materialize(
        preprocessing.category_counts(
            preparation.distinct_profiles(spark, data_dir), CATEGORICAL_COLUMNS
        )
    )
    updates = preprocessing.impute(
        _read_distinct_updates(spark, data_dir), preprocessing.learn_modes(counts)
    )
    return preprocessing.one_hot_long(
        updates, ["update_id"], CATEGORICAL_COLUMNS, counts
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric features in profile updates using the min and max of existing profiles."""
    return _scale_updates(spark, data_dir, "minmax")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric features in profile updates using the mean and standard deviation of existing profiles."""
    return _scale_updates(spark, data_dir, "standard")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric features in profile updates using the median and IQR of existing profiles."""
    return _scale_updates(spark, data_dir, "robust")


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded feature matrix with labels and split flags, one row per shopper and feature.

    The encoding is fitted on the training set only, and its category levels stay in a DataFrame.
    """
    dataset = preparation.split_shoppers(spark, data_dir)
    id_columns = [KEY, LABEL, "is_test"]
    counts = materialize(
        preprocessing.category_counts(dataset.train, CATEGORICAL_COLUMNS)
    )
    indicators = preprocessing.one_hot_long(
        dataset.rows, id_columns, CATEGORICAL_COLUMNS, counts
    )
    indicators = indicators.selectExpr(
        *id_columns, "concat(feature, '=', category_value)", "DOUBLE(indicator)"
    )
    scaled = preprocessing.scale(
        dataset.rows,
        preprocessing.learn_scaling(dataset.train, NUMERIC_INPUTS, "minmax"),
    )
    encoded = scaled.unpivot(
        id_columns, list(NUMERIC_INPUTS), "input_name", "input_value"
    ).union(indicators)
    return encoded.select(KEY, "input_name", "input_value", LABEL, "is_test")


def _assign_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = preparation.active_labels(spark, data_dir)
    return StratifiedSplit(labels, KEY, LABEL).assign(labels)


def _read_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_duplicates(
        read_table(spark, data_dir, "profile_updates"), copies_by="update_id"
    )


def _scale_updates(spark: SparkSession, data_dir: str, scaler: str) -> DataFrame:
    profiles = preparation.distinct_profiles(spark, data_dir).select(*PROFILE_INPUTS)
    if scaler == "robust":
        # Computing quartiles takes several scans; materialize to avoid repeating the deduplication shuffle.
        profiles = materialize(profiles)
    scalings = preprocessing.learn_scaling(profiles, PROFILE_INPUTS, scaler)
    return preprocessing.scale(
        _read_distinct_updates(spark, data_dir).select("update_id", *PROFILE_INPUTS),
        scalings,
    )
