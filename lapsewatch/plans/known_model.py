"""Jobs that apply, evaluate and explain a linear risk model with fixed weights."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.ml.attribution import linear_shap
from lapsewatch.ml.importance import permutation_importance
from lapsewatch.operators.metrics import roc_auc
from lapsewatch.plans.preparation import has_declined
from lapsewatch.plans.scorecard import KNOWN_MODEL, scorecard_inputs, scored_shoppers
from lapsewatch.schema import ACTIVITY, KEY
from lapsewatch.sources.storage import materialize


def score_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active shopper's margin, risk, total revenue and actual label."""
    return scored_shoppers(spark, data_dir).select(
        KEY, ACTIVITY, "margin", "risk", "total_revenue"
    )


def roc_auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per top category and overall (reported as a null category)."""
    scored = KNOWN_MODEL.transform(scorecard_inputs(spark, data_dir)).select(
        "*", has_declined()
    )
    exploded = scored.selectExpr(
        "explode(array(top_category, NULL)) AS top_category", "risk", "declined"
    )
    return roc_auc(exploded, "risk", "declined", by=["top_category"])


def shuffle_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by permutation importance, measured as the drop in ROC AUC."""
    shoppers = scorecard_inputs(spark, data_dir).select(
        KEY, has_declined(), *KNOWN_MODEL.encoding.columns
    )
    return permutation_importance(KNOWN_MODEL, materialize(shoppers))


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values for each shopper's log-odds of decline."""
    shoppers = materialize(
        scorecard_inputs(spark, data_dir).select(KEY, *KNOWN_MODEL.encoding.columns)
    )
    return linear_shap(KNOWN_MODEL, shoppers, shoppers).withColumnRenamed(
        "input_name", "feature"
    )
