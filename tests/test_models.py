"""Tests for preprocessing, the four model families and their explanations on synthetic data."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from lapsewatch.ml import scans, search, tree
from lapsewatch.ml.base import Candidate, FitSpec
from lapsewatch.ml.encoding import InputColumns, learn_encoding, learn_encodings
from lapsewatch.ml.newton import Hessian, WeightShape
from lapsewatch.ml.preprocessing import SCALERS
from lapsewatch.ml.stages import RiskClassifier
from lapsewatch.sources.storage import materialize, create_small_df
from tests import brute
from tests.compare import assert_same_rows

INPUTS = InputColumns(["kind"], ["a", "b"])
SCHEMA = "id long, kind string, a double, b double, declined boolean, fold int"
CANDIDATES = [
    Candidate("logistic", "none", c=2),
    Candidate("tree", "robust", max_depth=3, max_features=3),
    Candidate("knn", "minmax", neighbors=3),
    Candidate("svm", "standard"),
]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    kinds = rng.choice(["x", "y", "z"], 400)
    a = rng.normal(size=400)
    b = rng.normal(50, 10, 400)
    declined = rng.random(400) < brute.sigmoid(
        2 * a + a * (b - 50) / 5 + (kinds == "z")
    )
    return materialize(
        create_small_df(
            spark, zip(range(400), kinds, a, b, declined, np.arange(400) % 2), SCHEMA
        )
    )


@pytest.fixture(scope="module")
def models(rows):
    return {
        model.family: model for model in search.fit_models(rows, CANDIDATES, INPUTS)
    }


def matrix(encoding, df):
    return np.array(
        [row.x for row in encoding.with_vector(df, "x").orderBy("id").collect()], float
    )


@pytest.mark.parametrize(
    ("scaler", "expected"),
    [
        ("minmax", [0, 1 / 9, 2 / 9, 1]),
        ("standard", [-0.848528, -0.565685, -0.282843, 1.697056]),
        ("robust", [-0.5, -1 / 6, 1 / 6, 2.5]),
    ],
)
def test_scalers(spark, scaler, expected):
    df = create_small_df(
        spark, [(x, 0.1, x) for x in (1, 2, 3, 10)], "id int, same double, raw int"
    )
    encoded = matrix(
        learn_encoding(df, InputColumns([], ["id", "same"], ["raw"]), scaler), df
    )
    assert encoded.T == pytest.approx(
        np.array([expected, [0] * 4, [1, 2, 3, 10]]), abs=1e-6
    )


def test_category_imputation_and_encoding_match_in_spark_and_arrow(spark):
    train_df = create_small_df(
        spark, enumerate(["c", "b", "a", "c", "b", None]), "id int, kind string"
    )
    test_df = create_small_df(
        spark, enumerate(["a", "b", "c", "unseen", None]), "id int, kind string"
    )
    encoding = learn_encoding(train_df, InputColumns(["kind"], []))
    expected = [[0, 0], [1, 0], [0, 1], [0, 0], [1, 0]]
    assert encoding.names == ["kind=b", "kind=c"]
    assert matrix(encoding, test_df).tolist() == expected
    assert (
        encoding.matrix(test_df.toArrow().combine_chunks().to_batches()[0]).tolist()
        == expected
    )


def test_held_out_fold_does_not_leak_into_encoding(spark, rows):
    with_outlier_df = rows.union(
        create_small_df(spark, [(400, "only here", 1e6, -1e6, True, 2)], SCHEMA)
    )
    encodings = learn_encodings(with_outlier_df, INPUTS, SCALERS, [0, 2])
    baseline = learn_encodings(rows, INPUTS, SCALERS, [None])
    for scaler in SCALERS:
        assert (
            encodings[scaler, 2].levels
            == baseline[scaler, None].levels
            != encodings[scaler, 0].levels
        )
        for name in INPUTS.numeric:
            assert encodings[scaler, 2].scalings[name] == pytest.approx(
                baseline[scaler, None].scalings[name]
            )


def test_logistic_matches_spark_ml(rows, models):
    model = models["logistic"]
    vectors = model.encoding.with_vector(rows, "x").selectExpr(
        "x", "DOUBLE(declined) AS label"
    )
    reference = LogisticRegression(
        elasticNetParam=1, regParam=1 / (2 * 400), standardization=False, tol=1e-9
    )
    reference = reference.fit(
        vectors.withColumn("features", array_to_vector("x")).coalesce(1)
    )
    assert [*model.weights, model.intercept] == pytest.approx(
        [*reference.coefficients, reference.intercept], abs=2e-3
    )


def test_fit_is_unchanged_when_aggregates_exceed_collect_limit(
    rows, models, monkeypatch
):
    monkeypatch.setattr(scans, "FAN_IN", 3)
    monkeypatch.setattr(scans, "MAX_BYTES_PER_SCAN", 1)
    model, _ = search.fit_models(
        rows.repartition(5), [CANDIDATES[0], Candidate("logistic")], INPUTS
    )
    assert model.weights == pytest.approx(models["logistic"].weights)


def test_block_hessian_matches_dense_hessian():
    rng = np.random.default_rng(0)
    shape = WeightShape(levels=4, own=2, shared=3)
    levels = np.sort(rng.integers(-1, 4, 60))
    per_level = rng.normal(size=(60, 2))
    shared = rng.normal(size=(60, 3))
    x = np.hstack(
        [*(per_level * (levels == level)[:, None] for level in range(4)), shared]
    )
    hessian = Hessian.zeros(shape)
    dense_hessian = x.T @ x
    hessian.add_rows(levels, per_level, shared)
    vector = rng.normal(size=shape.size)
    free = np.arange(shape.size) % 3 > 0
    assert hessian.times(vector) == pytest.approx(dense_hessian @ vector)
    solution = hessian.solve(vector, free)
    assert solution[free] == pytest.approx(
        np.linalg.solve(dense_hessian[free][:, free], vector[free])
    )
    assert not solution[~free].any()


def test_all_grid_candidates_can_be_fitted(rows):
    models = search.fit_models(rows, search.PARAM_GRID, INPUTS)
    assert [model.family for model in models] == [
        candidate.family for candidate in search.PARAM_GRID
    ]
    assert {
        candidate
        for seed in range(80)
        for candidate in search.sample_candidates(seed=seed)
    } == set(search.PARAM_GRID)
    assert all(
        entry.mean_auc > 0.5
        for entry in search.cross_validate(rows, search.PARAM_GRID, INPUTS, folds=2)
    )


def test_fold_auc_is_none_without_both_training_classes(rows):
    cv_results = search.cross_validate(
        rows.where("fold = 0"), CANDIDATES, INPUTS, folds=2
    )
    assert all(entry.aucs == [None, None] for entry in cv_results)


def test_logistic_converges_on_separable_data_with_collinear_features(spark):
    df = spark.range(60).selectExpr(
        "id", "id AS a", "id AS b", "7 AS same", "id >= 30 AS declined"
    )
    model = search.fit_model(
        df, Candidate("logistic", "none", c=4), InputColumns([], ["a", "b", "same"])
    )
    x = np.arange(60.0)[:, None]
    y = np.arange(60) >= 30
    assert model.objective <= brute.logistic_objective(
        x, y, *brute.fit_l1_logistic_reference(x, y, 4), 4
    ) * (1 + 1e-6)
    assert model.weights[2] == 0


def test_nan_in_training_data_raises(spark, rows):
    with_nan_df = rows.union(
        create_small_df(spark, [(400, "x", math.nan, 1.0, True, 0)], SCHEMA)
    )
    with pytest.raises(PythonException, match="finite numeric inputs"):
        search.fit_model(with_nan_df, CANDIDATES[0], INPUTS)


def test_kernel_svm_separates_xor_pattern(spark):
    points = [(a, b, a * b > 0) for a, b in product((-2, -1, 1, 2), repeat=2)]
    df = create_small_df(spark, points * 3, "a double, b double, declined boolean")
    model = search.fit_model(
        df, Candidate("svm", "standard"), InputColumns([], ["a", "b"])
    )
    assert all(
        (row.margin > 0) == row.declined for row in model.transform(df).collect()
    )


def test_tree_recovers_known_split(rows):
    df = rows.selectExpr("kind", "a", "b", "b > 55 AS declined")
    root, left, right = search.fit_model(
        df, Candidate("tree", "none", max_depth=3), INPUTS
    ).nodes
    assert (root.input, root.threshold, left.risk, right.risk) == (
        3,
        pytest.approx(55, abs=0.3),
        0,
        1,
    )


@pytest.mark.parametrize(
    "b", ["IF(id = 0, -99999, b)", "1e9 + b / 1000", "1e9 + IF(id = 1, 5e4, b)"]
)
def test_splits_are_optimal_among_sampled_features_at_any_magnitude(rows, b):
    df = rows.selectExpr(
        "id", "kind", "a", f"{b} AS b", "declined AND b > 48 OR b > 58 AS declined"
    )
    candidate = Candidate("tree", max_depth=2, max_features=3)
    model = search.fit_model(df, candidate, INPUTS)
    x = matrix(model.encoding, df)
    y = np.array([row.declined for row in df.orderBy("id").collect()])
    node_masks = {1: np.full(len(x), True)}
    fit_spec = FitSpec(candidate, model.encoding)
    assert 3 in {node.input for node in model.nodes}
    for node in (node for node in model.nodes if node.input is not None):
        in_node, left = node_masks[node.number], x[:, node.input] <= node.threshold
        node_masks[2 * node.number], node_masks[2 * node.number + 1] = (
            in_node & left,
            in_node & ~left,
        )
        sampled_features = tree._sample_features(
            fit_spec, model.by_number(), node.number.bit_length() - 1, 42
        )[node.number]
        splits = (
            x[:, i] <= value
            for i in sampled_features
            for value in np.unique(x[in_node, i])[:-1]
        )
        min_impurity = min(
            brute.gini_impurity(y[in_node & split], y[in_node & ~split])
            for split in splits
        )
        assert (
            brute.gini_impurity(y[in_node & left], y[in_node & ~left])
            <= min_impurity + tree.TOLERANCE
        )


def test_shared_cross_validation_equals_separate_fits(rows):
    candidates = [*CANDIDATES, CANDIDATES[2]._replace(neighbors=5)]
    separate_models = search.fit_models(rows.where("fold = 0"), candidates, INPUTS)
    for cv_result, model in zip(
        search.cross_validate(rows, candidates, INPUTS, folds=2), separate_models
    ):
        assert cv_result.sizes == [200, 200]
        assert cv_result.aucs[1] == pytest.approx(
            search.model_auc(model, rows.where("fold = 1")), abs=1e-3
        )


def test_sampled_candidates_are_distinct_and_reproducible():
    assert len(set(search.PARAM_GRID)) == 72
    assert len(set(search.sample_candidates())) == 10
    assert (
        search.sample_candidates()
        == search.sample_candidates()
        != search.sample_candidates(seed=1)
    )


def test_classifier_pipeline_save_load_round_trip(rows, models, tmp_path):
    stage = RiskClassifier(
        scaler="none", c=2, categoricalCols=["kind"], numericCols=["a", "b"]
    )
    Pipeline(stages=[stage]).fit(rows).save(str(tmp_path / "stages"))
    reloaded = PipelineModel.load(str(tmp_path / "stages"))
    assert_same_rows(
        reloaded.transform(rows).collect(), models["logistic"].transform(rows).collect()
    )


def attribution_matrix(model, attributions_df, value_col="attribution"):
    pdf = attributions_df.toPandas()
    attributions = pdf.pivot(index="id", columns="input_name", values=value_col)[
        model.encoding.names
    ]
    return attributions.to_numpy(), pdf.groupby("id").base_value.first().to_numpy()
