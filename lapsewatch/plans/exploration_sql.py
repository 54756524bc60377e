"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.exploration`."""

from lapsewatch.plans import preparation_sql as steps
from lapsewatch.schema import (
    CATEGORICAL_COLUMNS,
    MINUTES_COLUMNS,
    PROFILE_NUMERIC_COLUMNS,
)

_STAGES_CTE = f"""
    WITH stages AS (SELECT 'all' AS stage, * FROM {steps.PROFILES}
                    UNION ALL SELECT 'active', * FROM {steps.SHOPPERS})"""

CLASS_SHARES = f"""{_STAGES_CTE}
    SELECT stage, activity, count(*) AS n, n / sum(n) OVER (PARTITION BY stage) AS fraction,
           row_number() OVER (PARTITION BY stage ORDER BY n DESC, activity)::INT AS place
    FROM stages GROUP BY stage, activity"""

_STAGE_VALUES = steps.unpivot_numeric(
    "stages", PROFILE_NUMERIC_COLUMNS, "stage, activity"
)

CLASS_HISTOGRAMS = f"""{_STAGES_CTE}
    SELECT * FROM ({steps.histogram(_STAGE_VALUES, "stage, feature", "stage, feature, activity", 20)})"""

_CLASS_VALUES = steps.unpivot_numeric("shoppers", PROFILE_NUMERIC_COLUMNS, "activity")

CLASS_DENSITIES = f"""
    WITH shoppers AS {steps.SHOPPERS}
    SELECT * FROM ({steps.densities(_CLASS_VALUES, "feature, activity")})"""

RETENTION_RATES = steps.union_all(
    f"""SELECT '{name}' AS feature, {name} AS category_value, count(*) AS n,
               count(*) FILTER (activity = 'stable') AS n_retained, n_retained / n AS rate
        FROM {steps.SHOPPERS} WHERE activity IN ('stable', 'declined') GROUP BY {name}"""
    for name in CATEGORICAL_COLUMNS
)

RETENTION_INTERVALS = f"""
    WITH outcomes AS (SELECT *, unnest(range(n + 1)) AS j FROM ({RETENTION_RATES})),
    reached AS (
        SELECT *, sum(CASE WHEN rate IN (0, 1) THEN (j = n_retained)::INT
                           ELSE exp(lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1)
                                    + j * ln(rate) + (n - j) * ln(1 - rate)) END)
                  OVER (PARTITION BY feature, category_value ORDER BY j) AS chance
        FROM outcomes)
    SELECT feature, category_value, n, rate,
           min(j / n) FILTER (chance >= 0.025) AS lo, min(j / n) FILTER (chance >= 0.975) AS hi
    FROM reached GROUP BY ALL"""

CLASS_SUMMARY = f"""
    WITH shoppers AS (
        SELECT * REPLACE (coalesce(minutes_previous, 0) AS minutes_previous,
                          coalesce(minutes_current, 0) AS minutes_current)
        FROM {steps.SHOPPERS} LEFT JOIN {steps.monthly_minutes(steps.MINUTES)} USING (id))
    SELECT activity, feature, count(*) AS n, avg(v) AS mean, median(v) AS median,
           sum(sum(v)) OVER (PARTITION BY feature) / sum(n) OVER (PARTITION BY feature) AS overall_mean
    FROM {steps.unpivot_numeric("shoppers", PROFILE_NUMERIC_COLUMNS + MINUTES_COLUMNS, "activity")} GROUP BY activity, feature"""

REVENUE_PER_CLASS = f"""
    SELECT activity, period, count(*) AS n_postings, count(DISTINCT id) AS n_shoppers,
           round(sum(revenue), 6) AS revenue, round(sum(revenue), 6) / n_shoppers AS revenue_per_shopper
    FROM {steps.impute_posting_outliers(steps.POSTINGS)} LEFT JOIN {steps.PROFILES} USING (id) GROUP BY activity, period"""

REVENUE_QUANTILES = f"""
    SELECT period, unnest([25, 50, 70, 75]) AS pct, n, unnest(amounts) AS revenue
    FROM (SELECT period, count(*) AS n, quantile_cont(revenue, [0.25, 0.5, 0.7, 0.75]) AS amounts
          FROM {steps.POSTINGS} GROUP BY ROLLUP (period))
    WHERE n > 0"""
