"""DuckDB reference queries for the final results of the streams in :mod:`lapsewatch.streaming.profiles`."""

from lapsewatch.plans import preparation_sql as steps

CURRENT_PROFILES = f"""
    WITH latest AS {steps.LATEST_UPDATES}
    SELECT * REPLACE (CASE WHEN isfinite(marketing_6m) THEN marketing_6m END AS marketing_6m,
                      CASE WHEN isfinite(promo_share) THEN promo_share END AS promo_share)
    FROM (SELECT * FROM {steps.DISTINCT_PROFILES} ANTI JOIN latest USING (id)
          UNION ALL BY NAME SELECT * EXCLUDE (exported_at) FROM latest)"""

UPDATE_SCORES = f"""
    SELECT update_id, id, coalesce(m.minutes_current, 0) AS minutes_current,
           CASE WHEN id IS NOT NULL AND isfinite(promo_share) THEN 1 / (1 + exp(-round(
               -2 + marketing_current + 0.5 * promo_share - 0.125 * pages_per_visit::DOUBLE
               + 0.001 * coalesce(m.minutes_current, 0)::DOUBLE, 6))) END AS risk
    FROM {steps.DISTINCT_UPDATES} LEFT JOIN {steps.monthly_minutes(steps.MINUTES)} m USING (id)"""

LATEST_RETENTION_RATES = f"""
    SELECT top_category, count(*) AS n, count(*) FILTER (activity = 'stable') AS n_retained, n_retained / n AS rate
    FROM {steps.LATEST_UPDATES} WHERE top_category IS NOT NULL AND activity IN ('stable', 'declined')
    GROUP BY top_category"""

DAILY_SHARES = f"""
    SELECT exported_at::DATE AS export_day, count(*) AS n_updates,
           count(*) FILTER (activity = 'declined') AS n_declined, count(*) FILTER (activity = 'stable') AS n_stable,
           n_declined / nullif(n_declined + n_stable, 0) AS declined_share
    FROM {steps.DISTINCT_UPDATES} WHERE exported_at IS NOT NULL GROUP BY export_day"""
