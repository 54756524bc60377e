"""Executor memory overhead of a hyperparameter search: one Python worker per core and no off-heap read buffers."""

import re

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.ml import search
from lapsewatch.ml.base import Candidate
from lapsewatch.ml.encoding import InputColumns
from lapsewatch.operators import metrics
from lapsewatch.sources.storage import materialize


def test_margin_cross_validation_runs_at_most_one_python_operator_per_stage(
    spark, monkeypatch, capsys
):
    train_df = spark.range(0, 600, 1, 2).selectExpr(
        "id",
        "INT(id % 2) AS fold",
        "sin(id) AS a",
        "sin(id) + cos(7 * id) > 0 AS declined",
    )
    original_collect = type(train_df).collect
    monkeypatch.setattr(
        type(train_df), "collect", lambda df: df.explain() or original_collect(df)
    )
    monkeypatch.setattr(metrics, "SLICE_ROWS", 100)
    results = search.cross_validate(
        train_df,
        [Candidate("logistic", c=4), Candidate("svm")],
        InputColumns([], ["a"]),
        folds=2,
    )

    stages = re.split("Physical Plan|Exchange", capsys.readouterr().out)
    assert max(len(re.findall("InArrow|EvalPython", stage)) for stage in stages) == 1
    assert all(result.mean_auc > 0.8 for result in results)


def test_batch_auc_with_map_side_aggregation_is_exact(spark):
    def score_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            scores = np.select(
                [ids % 11 == 0, ids % 13 == 0, ids % 17 == 0],
                [np.nan, np.inf, -np.inf],
                ids % 7,
            )
            yield pa.record_batch(
                {
                    "y": pa.array(ids % 7 + ids % 5 > 4, mask=ids % 19 == 0),
                    "s": scores,
                    "g": ids % 3,
                }
            )

    scorer = metrics.BatchScorer(
        spark.range(0, 900, 1, 3), score_batches, "y boolean, s double, g bigint"
    )
    actual = {
        row.g: row[1:]
        for row in metrics.batch_roc_auc(scorer, "s", "y", ["g"], [2.0, 4.5]).collect()
    }
    expected = metrics.roc_auc(scorer.frame(), "s", "y", ["g"]).collect()
    assert actual == {row.g: pytest.approx(row[1:], abs=1e-12) for row in expected}


def test_scanning_materialized_table_does_not_retain_off_heap_buffers(spark):
    bean_class = spark._jvm.java.lang.Class.forName(
        "java.lang.management.BufferPoolMXBean"
    )
    pools = spark._jvm.java.lang.management.ManagementFactory.getPlatformMXBeans(
        bean_class
    )
    get_memory_used = bean_class.getMethod("getMemoryUsed", None)
    df = materialize(
        spark.range(0, 2_000_000, 1, 1).selectExpr(
            "rand(1) AS a", "rand(2) AS b", "rand(3) AS c"
        )
    )

    initial_bytes = sum(get_memory_used.invoke(pool, None) for pool in pools)
    assert df.selectExpr("avg(a + b + c)").first()[0] == pytest.approx(1.5, abs=0.01)
    assert (
        sum(get_memory_used.invoke(pool, None) for pool in pools) - initial_bytes
        < 4 << 20
    )
