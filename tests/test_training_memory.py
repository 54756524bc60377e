"""Training scans materialized rows without caching them on the executors."""

import numpy as np

from lapsewatch.ml.base import Candidate, FitSpec
from lapsewatch.ml.encoding import Encoding
from lapsewatch.ml.preprocessing import UNSCALED
from lapsewatch.ml.scans import solve_together
from lapsewatch.sources.storage import materialize


def test_each_scan_aggregates_all_rows_without_caching(spark, no_caching):
    num_rows, feature_names = 30_000, list("abcdefgh")
    feature_exprs = (f"DOUBLE(id % 10) AS {name}" for name in feature_names)
    df = materialize(
        spark.range(0, num_rows, 1, 1).selectExpr(
            "id % 2 = 0 AS declined", *feature_exprs
        )
    )

    def compute_sums(design, labels):
        return np.array([design.x.sum(), labels.sum()])

    def scan_twice():
        return [(yield compute_sums).tolist(), (yield compute_sums).tolist()]

    fit_spec = FitSpec(
        Candidate("logistic"), Encoding({}, dict.fromkeys(feature_names, UNSCALED))
    )
    assert solve_together(df, [fit_spec], [scan_twice()]) == [
        [[4.5 * num_rows * len(feature_names), num_rows / 2]] * 2
    ]
