"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.features`."""

from lapsewatch.plans import preparation_sql as steps

MONTHLY_REVENUE = f"""
    SELECT *, round(revenue_earlier + revenue_previous + revenue_current, 6) AS total_revenue
    FROM {steps.monthly_revenue(steps.POSTINGS)}"""

MONTHLY_MINUTES = f"SELECT * FROM {steps.monthly_minutes(steps.MINUTES)}"

STEADY_BUYERS = f"""
    SELECT id, activity, least(revenue_earlier, revenue_previous, revenue_current) AS lowest_revenue,
           promo_share > 0 AS promo_active
    FROM {steps.PROFILES} JOIN {steps.monthly_revenue(steps.POSTINGS)} USING (id)
    WHERE revenue_earlier != 0 AND revenue_previous != 0 AND revenue_current != 0"""

PROFIT_PER_SHOPPER = f"""
    SELECT id, activity, top_category, coalesce(n_postings, 0) AS n_postings, profit
    FROM {steps.PROFILES} LEFT JOIN {steps.BOOKED_PROFIT} USING (id)"""

FEATURE_TABLE = steps.build_feature_table(steps.PROFILES, steps.POSTINGS, steps.MINUTES)
