"""DuckDB reference queries for the final results of the streams in :mod:`lapsewatch.streaming.ledgers`."""

from lapsewatch.plans import preparation_sql as steps
from lapsewatch.plans.ingestion_sql import EXPORT_POSTINGS

DISTINCT_POSTINGS = f"SELECT * FROM {EXPORT_POSTINGS}"

CLEAN_MINUTES = f"SELECT id, replace(period, 'previuos', 'previous') AS period, minutes FROM {steps.MINUTES}"

PERIOD_FEATURES = f"""
    SELECT id, round(coalesce(e, 0), 6) AS revenue_earlier, round(coalesce(p, 0), 6) AS revenue_previous,
           round(coalesce(c, 0), 6) AS revenue_current,
           coalesce(minutes_previous, 0) AS minutes_previous, coalesce(minutes_current, 0) AS minutes_current
    FROM (SELECT id, sum(revenue) FILTER (period = 'earlier') AS e, sum(revenue) FILTER (period = 'previous') AS p,
                 sum(revenue) FILTER (period = 'current') AS c
          FROM {steps.POSTINGS} WHERE revenue <= 100000 AND period IN ('earlier', 'previous', 'current') GROUP BY id)
    FULL JOIN {steps.monthly_minutes(steps.MINUTES)} USING (id)"""
