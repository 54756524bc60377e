"""Tests that approximate jobs stay within their stated error bounds."""

import pytest

from lapsewatch.plans import (
    exploration,
    inspection,
    inspection_sql,
    known_model_sql,
    segments,
    segments_sql,
)
from tests.compare import connect_duckdb


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, prob):
    assert (values < estimate - 1e-12).sum() <= (prob + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-12).sum() >= (prob - 0.001) * len(values) - 1


def test_distinct_counts(spark, shop):
    exact = {
        row[:3]: row[3]
        for row in connect_duckdb(shop)
        .sql(inspection_sql.EXACT_DISTINCT_COUNTS)
        .fetchall()
    }
    actual = {
        row[:3]: row[3]
        for row in inspection.approx_distinct_counts(spark, shop).collect()
    }
    assert actual == pytest.approx(exact, rel=0.03)


def test_revenue_quantiles(spark, shop):
    postings = (
        connect_duckdb(shop)
        .sql("FROM shopper_revenue WHERE period IS NOT NULL AND isfinite(revenue)")
        .df()
    )
    groups = {period: group.revenue for period, group in postings.groupby("period")}
    groups |= {None: postings.revenue} if groups else {}
    actual = exploration.approx_revenue_quantiles(spark, shop).collect()
    assert len(actual) == 4 * len(groups)
    for period, pct, n, revenue in actual:
        assert n == len(groups[period])
        assert_near_quantile(groups[period], revenue, pct / 100)


def test_risk_segment(spark, shop):
    scored = connect_duckdb(shop).sql(known_model_sql.SCORES).df()
    actual = segments.approx_risk_segment(spark, shop).collect()
    assert bool(actual) == bool(len(scored))
    for risk, revenue in {row[-2:] for row in actual}:
        assert_near_quantile(scored.risk, risk, 0.7)
        assert_near_quantile(scored.total_revenue, revenue, 0.7)
        selected = scored[
            (scored.risk >= risk - 1e-12) & (scored.total_revenue >= revenue)
        ]
        assert sorted(row.id for row in actual) == sorted(selected.id)


def test_densities(spark, shop):
    exact = (
        connect_duckdb(shop)
        .sql(segments_sql.EXACT_METRIC_DENSITIES)
        .df()
        .set_index(["metric", "grid_point"])
    )
    actual = segments.approx_risk_and_revenue_densities(spark, shop).collect()
    assert len(actual) == len(exact)
    for metric, grid_point, x, bandwidth, density in actual:
        expected = exact.loc[metric, grid_point]
        assert (x, bandwidth) == pytest.approx((expected.x, expected.bandwidth))
        assert (
            0
            <= density
            == pytest.approx(expected.density, abs=0.001 * exact.density[metric].max())
        )
