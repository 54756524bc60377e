"""Invariants that job results (pandas DataFrames) must satisfy on any shop dataset, independent of the job's SQL."""

import numpy as np


def is_constant(values):
    return len(set(values)) == 1


def is_non_decreasing(df, *columns):
    return (np.diff(df[list(columns)].dropna().to_numpy(float), axis=1) >= -1e-9).all()


def holdout_is_one_quarter(df):
    sizes = df.groupby("declined").is_test.agg(["sum", "size"])
    return (sizes["sum"] == np.floor(sizes["size"] / 4 + 0.5)).all()


def bin_totals_match_across_features(df):
    totals = df.groupby(["stage", "activity", "feature"], dropna=False).n.sum()
    return totals.groupby(["stage", "activity"], dropna=False).agg(is_constant).all()


def degenerate_rates_have_zero_width_intervals(df):
    degenerate_df = df[df.rate.isin([0, 1])]
    return (degenerate_df.lo == degenerate_df.rate).all() and (
        degenerate_df.hi == degenerate_df.rate
    ).all()


def segment_size_is_monotonic_in_cutoffs(df):
    grid = df.pivot(
        index="risk_pct", columns="revenue_pct", values="n_selected"
    ).to_numpy()
    return all((np.diff(grid, axis=axis) <= 0).all() for axis in (0, 1))


def quadrants_are_ordered(df):
    high_risk, high_revenue = (
        df.quadrant.isin(["both", quadrant])
        for quadrant in ("risk_only", "revenue_only")
    )
    dimensions = ((df.risk, high_risk), (df.total_revenue, high_revenue))
    return all(
        values[is_high].min() > values[~is_high].max() for values, is_high in dimensions
    )
