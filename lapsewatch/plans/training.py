"""Jobs that train, compare and select models of declining activity."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lit

from lapsewatch.ml import search
from lapsewatch.ml.base import Candidate, RiskModel
from lapsewatch.ml.store import load_model, save_model
from lapsewatch.operators.metrics import roc_curve
from lapsewatch.plans.preparation import ShopperDataset, split_shoppers
from lapsewatch.schema import KEY, LABEL
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import ResultFolder, create_small_df
from lapsewatch.sources.tables import open_result_folder

LOGISTIC = Candidate("logistic", c=4)
TREE = Candidate("tree", max_depth=4, max_features=4)
NEIGHBORS = Candidate("knn", neighbors=6)
SVM = Candidate("svm")

# Target recall for approximate nearest-neighbour search.
APPROXIMATE_RECALL = 0.97

LEADERBOARD_SCHEMA = (
    "place int, family string, scaler string, max_depth int, max_features int, neighbors int, c int,"
    " cv_auc double, test_auc double"
)


def fit_l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the study's chosen model, an L1-regularised logistic regression with C = 4, and return its weights."""
    dataset = split_shoppers(spark, data_dir)
    report_rows = []
    if all(dataset.split.train_sizes):
        model = search.fit_model(dataset.train, LOGISTIC)
        summary = (
            sum(dataset.split.train_sizes),
            model.objective,
            search.model_auc(model, dataset.test),
        )
        weights = [
            *zip(model.encoding.names, model.weights),
            ("intercept", model.intercept),
        ]
        report_rows = [(*weight, *summary) for weight in weights]
    schema = "input_name string, weight double, n_train bigint, objective double, test_auc double"
    return create_small_df(spark, report_rows, schema)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Gini tree of depth 4 and return its nodes. Node ``i`` has children ``2i`` and ``2i + 1``."""
    dataset = split_shoppers(spark, data_dir)
    model = search.fit_model(dataset.train, TREE)
    auc = search.model_auc(model, dataset.test)
    feature_names = dict(enumerate(model.encoding.names))
    node_rows = [
        (
            node.number,
            feature_names.get(node.input),
            node.threshold,
            node.rows,
            node.risk,
            auc,
        )
        for node in model.nodes
        if node.rows
    ]
    schema = "node int, split_input string, threshold double, n_train bigint, risk double, test_auc double"
    return create_small_df(spark, node_rows, schema)


def train_quadratic_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quadratic-kernel SVM and return each shopper's margin and uncalibrated risk."""
    dataset = split_shoppers(spark, data_dir)
    if not all(dataset.split.train_sizes):
        return create_small_df(
            spark,
            [],
            "id bigint, is_test boolean, declined boolean, margin double, risk double",
        )
    model = search.fit_model(dataset.train, SVM)
    return model.transform(dataset.rows).select(KEY, "is_test", LABEL, "margin", "risk")


def knn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test shopper's k-NN risk for k = 2 to 6, using one exact search of the training set."""
    dataset = split_shoppers(spark, data_dir)
    neighbors = search.fit_model(dataset.train, NEIGHBORS).neighbors(dataset.test)
    scored_df = neighbors.withColumn(
        "risk", expr("avg(INT(label))").over(Window.partitionBy(KEY).orderBy("place"))
    )
    return scored_df.filter("place > 1").selectExpr(
        KEY, "place AS k", "risk", "distance AS radius"
    )


def approx_knn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test shopper's six approximate nearest training neighbours and the resulting risk.

    Every query probes the same small number of nearest tiles. The probe count is tuned against an
    exact search on a sample of shoppers to reach ``APPROXIMATE_RECALL``.
    """
    dataset = split_shoppers(spark, data_dir)
    model = search.fit_model(dataset.train, NEIGHBORS)
    neighbors = model.neighbors(
        dataset.test, model.probes_for(APPROXIMATE_RECALL, dataset.test)
    )
    risk = expr("avg(INT(label))").over(Window.partitionBy(KEY))
    return neighbors.select(KEY, "place", "neighbor_id", "distance", risk.alias("risk"))


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the logistic model for every C value and scaler in the grid."""
    candidates = [
        candidate for candidate in search.PARAM_GRID if candidate.family == "logistic"
    ]
    report_rows = [
        (
            cv_result.candidate.scaler,
            cv_result.candidate.c,
            fold,
            size,
            auc,
            cv_result.mean_auc,
        )
        for cv_result in search.cross_validate(
            split_shoppers(spark, data_dir).train, candidates
        )
        for fold, (size, auc) in enumerate(zip(cv_result.sizes, cv_result.aucs))
    ]
    return create_small_df(
        spark,
        report_rows,
        "scaler string, c int, fold int, n bigint, auc double, mean_auc double",
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four classifier families by ROC AUC on the same test set."""
    dataset, ranked = split_shoppers(spark, data_dir), []
    train_sizes = dataset.split.train_sizes
    test_sizes = dataset.split.test_sizes
    if all(train_sizes + test_sizes):
        models = search.fit_models(dataset.train, [LOGISTIC, TREE, NEIGHBORS, SVM])
        aucs = run_concurrently(
            spark, [partial(search.model_auc, model, dataset.test) for model in models]
        )
        ranked = sorted(
            zip((model.family for model in models), aucs),
            key=lambda entry: (-entry[1], entry[0]),
        )
    rows = [
        (family, rank, sum(train_sizes), sum(test_sizes), auc)
        for rank, (family, auc) in enumerate(ranked, 1)
    ]
    return create_small_df(
        spark,
        rows,
        "family string, place int, n_train bigint, n_test bigint, test_auc double",
    )


def evaluate_risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model on the test set at every classification threshold.

    Each row is a point on the ROC and precision-recall curves, with its F1 score.
    """
    dataset = split_shoppers(spark, data_dir)
    scored_df = search.fit_model(dataset.train, LOGISTIC).transform(dataset.test)
    return roc_curve(
        scored_df.filter(lit(all(dataset.split.train_sizes))), "risk", LABEL
    )


def select_decline_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a random search over families and scalers; return the leaderboard with the best model's test AUC.

    The best model is refitted and saved with its preprocessing to ``search/model``.
    """
    results = open_result_folder(spark, data_dir, out_dir)
    return save_search(
        split_shoppers(spark, data_dir), search.sample_candidates(), results
    )[1]


def save_search(
    dataset: ShopperDataset, candidates: Sequence[Candidate], results: ResultFolder
) -> tuple[RiskModel, DataFrame]:
    """Atomically publish a search's best model and leaderboard. Only the best model is scored on the test set."""
    spark = results.spark

    def search_and_write(path: str) -> None:
        cv_results, best_model = search.search_models(dataset.train, candidates)
        auc = search.model_auc(best_model, dataset.test)
        rows = [
            (rank, *cv_result.candidate, cv_result.mean_auc, auc if rank == 1 else None)
            for rank, cv_result in enumerate(cv_results, 1)
        ]
        create_small_df(spark, rows, LEADERBOARD_SCHEMA).coalesce(1).write.parquet(
            f"{path}/leaderboard"
        )
        save_model(spark, best_model, f"{path}/model")

    return load_search(spark, results.publish("search", search_and_write))


def load_search(spark: SparkSession, folder: str) -> tuple[RiskModel, DataFrame]:
    """Load the best model and the leaderboard from a ``search`` folder."""
    return load_model(spark, f"{folder}/model"), spark.read.schema(
        LEADERBOARD_SCHEMA
    ).parquet(f"{folder}/leaderboard")
