"""Tests for cross-validation on margin scores, which rarely have ties."""

import pytest

from lapsewatch.ml import search
from lapsewatch.ml.base import Candidate
from lapsewatch.ml.encoding import InputColumns
from lapsewatch.operators import metrics


def test_margin_aucs_match_roc_auc_without_grouping_by_score(spark, monkeypatch):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id",
        "INT(id % 2) AS fold",
        "round(sin(id), 2) AS a",
        "sin(id) + cos(7 * id) > 0 AS declined",
    )
    expected = [
        row.auc
        for row in sorted(metrics.roc_auc(df, "a", "declined", ["fold"]).collect())
    ]
    monkeypatch.setattr(metrics, "SLICE_ROWS", 100)
    monkeypatch.setattr(search, "roc_auc", pytest.fail)
    [result] = search.cross_validate(
        df, [Candidate("logistic", c=4)], InputColumns([], ["a"]), folds=2
    )
    assert result.aucs == pytest.approx(expected, abs=1e-12)
