"""Test the training, scoring and explanation jobs against single-machine reference implementations."""

from functools import cached_property

import numpy as np
import pandas as pd
import pytest
from lapsewatch.ml.search import sample_candidates, fit_model
from lapsewatch.plans import known_model, training
from lapsewatch.plans.features_sql import FEATURE_TABLE
from lapsewatch.plans.model_inputs_sql import FOLDS, SPLIT
from lapsewatch.schema import (
    CATEGORICAL_COLUMNS,
    PERIOD_COLUMNS,
    REVENUE_COLUMNS,
    TABLES,
)
from tests import brute, shops
from tests.compare import connect_duckdb


class ReferenceStudy:
    """A shop's feature table in pandas, with an optimal logistic model for reference."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        sql = f"FROM ({FEATURE_TABLE}) JOIN ({SPLIT}) USING (id) LEFT JOIN ({FOLDS}) USING (id, declined) ORDER BY id"
        self.rows = self.frame(sql)
        self.rows["total_revenue"] = (
            self.rows[list(REVENUE_COLUMNS)].sum(axis=1).round(6)
        )
        self.train, self.test = (
            self.rows[~self.rows.is_test],
            self.rows[self.rows.is_test],
        )
        self.names, self.x = brute.encode(self.train, self.train)
        self.y = self.train.declined.to_numpy()
        self.weights, self.intercept = brute.fit_l1_logistic_reference(
            self.x, self.y, 4
        )

    def frame(self, sql):
        table = connect_duckdb(self.data_dir).sql(sql).arrow().read_pandas()
        return table.fillna(dict.fromkeys(PERIOD_COLUMNS, 0))

    def encode(self, pdf):
        return brute.encode(self.train, pdf)[1]

    def risk(self, pdf):
        return brute.sigmoid(self.encode(pdf) @ self.weights + self.intercept)

    def attributions(self, pdf):
        return pd.DataFrame(
            self.weights * (self.encode(pdf) - self.x.mean(axis=0)), pdf.id, self.names
        )

    @cached_property
    def segment(self):
        pdf = self.rows.assign(risk=self.risk(self.rows))
        return pdf[
            (pdf.risk >= pdf.risk.quantile(0.7))
            & (pdf.total_revenue >= pdf.total_revenue.quantile(0.7))
        ]


@pytest.fixture(scope="module")
def study(small_shop):
    return ReferenceStudy(small_shop)


@pytest.fixture(scope="module")
def awkward(awkward_shop):
    return ReferenceStudy(awkward_shop)


def copy_shop_with_categories(medium_shop, output_dir, num_shoppers, num_categories):
    """Copy a shop, keeping profiles for only the first ``num_shoppers`` IDs, spread evenly over synthetic categories."""
    with connect_duckdb(medium_shop) as connection:
        connection.execute(
            f"""CREATE OR REPLACE TABLE shopper_profiles AS
            SELECT * REPLACE ('category ' || dense_rank() OVER (ORDER BY id) % {num_categories} AS top_category)
            FROM shopper_profiles QUALIFY dense_rank() OVER (ORDER BY id) <= {num_shoppers}"""
        )
        for table in TABLES:
            connection.execute(f"COPY {table} TO '{output_dir / table}.parquet'")
    return str(output_dir)


@pytest.fixture(scope="module")
def wide(medium_shop, tmp_path_factory):
    return ReferenceStudy(
        copy_shop_with_categories(
            medium_shop, tmp_path_factory.mktemp("wide"), 1500, 200
        )
    )


@pytest.fixture(scope="module")
def searched(spark, study, tmp_path_factory):
    """Run a model search and return its output directory and leaderboard."""
    output_dir = tmp_path_factory.mktemp("search")
    return output_dir, sorted(
        training.select_decline_model(spark, study.data_dir, output_dir).collect()
    )


@pytest.fixture
def run(spark):
    return (
        lambda job, shop, *sort_cols: job(spark, shop.data_dir)
        .toPandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


@pytest.mark.parametrize("shop", ["study", "awkward", "wide"])
def test_logistic_weights_are_optimal(run, request, shop):
    shop = request.getfixturevalue(shop)
    result = run(training.fit_l1_logistic, shop).set_index("input_name")
    weights = result.weight[shop.names].to_numpy()
    summary = result.loc["intercept"]
    assert (len(result), summary.n_train) == (len(shop.names) + 1, len(shop.train))
    assert summary.objective == pytest.approx(
        brute.logistic_objective(shop.x, shop.y, weights, summary.weight, 4)
    )
    assert summary.objective <= brute.logistic_objective(
        shop.x, shop.y, shop.weights, shop.intercept, 4
    ) * (1 + 1e-6)
    assert summary.test_auc == pytest.approx(
        brute.auc(shop.encode(shop.test) @ weights, shop.test.declined)
    )


def test_tree_rules_reproduce_node_counts_and_use_optimal_thresholds(run, study):
    rules = run(training.train_decision_tree, study, "node")
    x_test = study.encode(study.test)
    node_masks = {1: (np.full(len(study.x), True), np.full(len(x_test), True))}
    risks = np.zeros(len(x_test))
    for rule in rules.itertuples():
        train, test = node_masks.pop(rule.node)
        y, risks[test] = study.y[train], rule.risk
        assert (rule.n_train, rule.risk) == (len(y), pytest.approx(y.mean()))
        if rule.split_input is not None:
            values = [
                x[:, study.names.index(rule.split_input)] for x in (study.x, x_test)
            ]
            node_masks[2 * rule.node] = (
                train & (values[0] <= rule.threshold),
                test & (values[1] <= rule.threshold),
            )
            node_masks[2 * rule.node + 1] = (
                train & (values[0] > rule.threshold),
                test & (values[1] > rule.threshold),
            )
            x_node = values[0][train]
            impurities = [
                brute.gini_impurity(y[x_node <= t], y[x_node > t])
                for t in (rule.threshold, *np.unique(x_node)[:-1])
            ]
            assert impurities[0] <= min(impurities) + 1e-3
    assert not node_masks and 15 < rules.node.max() < 32
    assert rules.test_auc[0] == pytest.approx(brute.auc(risks, study.test.declined))


@pytest.mark.parametrize("shop", ["study", "awkward", "wide"])
def test_kernel_svm_is_close_to_exact_solution(run, request, shop):
    shop = request.getfixturevalue(shop)
    result = run(training.train_quadratic_svm, shop, "id")
    exact = brute.fit_kernel_svm(shop.x, shop.y)
    assert result.id.tolist() == shop.rows.id.tolist()
    loss, exact_loss = (
        np.maximum(0, 1 - (2 * shop.y - 1) * m).mean()
        for m in (result.margin[~result.is_test], exact(shop.x))
    )
    assert loss == pytest.approx(exact_loss, rel=0.01)
    exact_auc = brute.auc(exact(shop.encode(shop.test)), shop.test.declined)
    assert brute.auc(
        result.margin[result.is_test], shop.test.declined
    ) == pytest.approx(exact_auc, abs=0.01)


def test_knn_risks_match_brute_force(run, awkward):
    expected = []
    for point in awkward.encode(awkward.test):
        indices, distances = brute.find_nearest(awkward.x, awkward.train.id, point, 6)
        expected += [
            (k, awkward.y[indices[:k]].mean(), distances[k - 1]) for k in range(2, 7)
        ]
    assert run(training.knn_risk, awkward, "id", "k").drop(
        columns="id"
    ).to_numpy() == pytest.approx(np.array(expected))


def test_approximate_knn_has_high_recall(run, medium_shop):
    shop = ReferenceStudy(medium_shop)
    result = run(training.approx_knn_risk, shop, "id", "place")
    hits = 0
    assert (
        result.id.tolist() == shop.test.id.repeat(6).tolist()
        and not result.duplicated(["id", "neighbor_id"]).any()
    )
    neighbors = np.searchsorted(shop.train.id, result.neighbor_id).reshape(-1, 6)
    assert result.risk[::6].to_numpy() == pytest.approx(shop.y[neighbors].mean(axis=1))
    for point, indices, reported in zip(
        shop.encode(shop.test), neighbors, result.distance.to_numpy().reshape(-1, 6)
    ):
        distances = np.linalg.norm(shop.x - point, axis=1)
        assert np.allclose(reported, distances[indices])
        hits += (distances[indices] <= np.partition(distances, 5)[5]).sum()
    assert hits >= 0.95 * len(result)


def test_cross_validation_refits_encoding_and_model_per_fold(run, study):
    result = run(training.cross_validate_logistic, study, "scaler", "c", "fold")
    assert len(result) == 60
    assert result.mean_auc.tolist() == pytest.approx(
        result.groupby(["scaler", "c"]).auc.transform("mean").tolist()
    )
    for row in result[::4].itertuples():
        train, held_out = (
            study.train[study.train.fold != row.fold],
            study.train[study.train.fold == row.fold],
        )
        x, x_held_out = (
            brute.encode(train, split, row.scaler)[1] for split in (train, held_out)
        )
        weights, _ = brute.fit_l1_logistic_reference(
            x, train.declined.to_numpy(), row.c
        )
        expected = brute.auc(x_held_out @ weights, held_out.declined)
        assert (row.n, row.auc) == (len(held_out), pytest.approx(expected, abs=1e-3))


def test_model_families_are_compared_on_same_split(run, study):
    result = run(training.compare_model_families, study, "place").set_index("family")
    assert (
        result.place.tolist() == [1, 2, 3, 4]
        and result.test_auc.is_monotonic_decreasing
    )
    assert {*zip(result.n_train, result.n_test)} == {
        (len(study.train), len(study.test))
    }
    votes = [
        study.y[brute.find_nearest(study.x, study.train.id, point, 6)[0]].mean()
        for point in study.encode(study.test)
    ]
    assert result.test_auc.knn == pytest.approx(brute.auc(votes, study.test.declined))
    assert result.test_auc.logistic == pytest.approx(
        brute.auc(study.risk(study.test), study.test.declined), abs=1e-3
    )
    margins = brute.fit_kernel_svm(study.x, study.y)(study.encode(study.test))
    assert result.test_auc.svm == pytest.approx(
        brute.auc(margins, study.test.declined), abs=0.01
    )
    assert result.test_auc.tree == pytest.approx(
        run(training.train_decision_tree, study).test_auc[0]
    )


def test_classification_metrics_at_every_risk_cutoff(run, awkward):
    result = run(training.evaluate_risk_cutoffs, awkward, "place")
    risk = awkward.risk(awkward.test)
    positive = awkward.test.declined
    assert (
        result.place.tolist() == list(range(1, len(result) + 1))
        and (result.cutoff.diff()[1:] < 0).all()
    )
    num_flagged = result.tp + result.fp
    assert result.cutoff.to_numpy() == pytest.approx(
        np.sort(risk)[::-1][num_flagged - 1], abs=2e-3
    )
    assert result.tp.to_numpy() == pytest.approx(
        positive.to_numpy()[np.argsort(-risk)].cumsum()[num_flagged - 1], abs=1
    )
    assert (result.tp.iloc[-1], result.fp.iloc[-1]) == (
        positive.sum(),
        (~positive).sum(),
    )
    precision = result.tp / num_flagged
    recall = result.tp / positive.sum()
    rates = [
        precision,
        recall,
        result.fp / (~positive).sum(),
        2 * result.tp / (num_flagged + positive.sum()),
    ]
    assert result[
        ["precision", "recall", "false_positive_rate", "f1"]
    ].to_numpy() == pytest.approx(np.transpose(rates))
    assert result.auc.to_numpy() == pytest.approx(
        np.trapezoid([0, *result.recall], [0, *result.false_positive_rate])
    )


def assert_expected_importance(result, pdf, score_fn):
    rng = np.random.default_rng(0)
    baseline = brute.auc(score_fn(pdf), pdf.declined)
    assert result.importance.is_monotonic_increasing and result.baseline_auc[
        0
    ] == pytest.approx(baseline, abs=1e-3)
    for row in result.itertuples():
        permutations = (
            pdf.assign(**{row.feature: rng.permutation(pdf[row.feature])})
            for _ in range(15)
        )
        expected = baseline - np.mean(
            [brute.auc(score_fn(permuted), pdf.declined) for permuted in permutations]
        )
        assert row.importance == pytest.approx(expected, abs=0.025)


def test_known_model_permutation_importance(run, study):
    margin = "marketing_current + 0.5 * promo_share - 0.125 * pages_per_visit + 0.001 * minutes_current"
    result = run(known_model.shuffle_importance, study, "place")
    assert_expected_importance(
        result, study.rows, lambda pdf: pdf.eval(margin).round(6)
    )


@pytest.fixture(scope="module")
def stable_shop(tmp_path_factory):
    tables = shops.generate_edge_case_tables(shoppers=40)
    tables["shopper_profiles"] = [
        (shopper_id, "stable", *rest)
        for shopper_id, _, *rest in tables["shopper_profiles"]
    ]
    return shops.write_shop(tmp_path_factory.mktemp("stable"), tables)
