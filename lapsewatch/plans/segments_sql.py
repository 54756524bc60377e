"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.segments`."""

from lapsewatch.plans import preparation_sql as steps
from lapsewatch.plans.known_model_sql import CONTRIBUTIONS, WITH_SCORED, score_profiles
from lapsewatch.schema import PROFILE_NUMERIC_COLUMNS, REVENUE_PERIODS


def _with_segment_flags(source: str, value_column: str = "total_revenue") -> str:
    return f"""(
        SELECT *, risk >= risk_threshold AS high_risk, {value_column} >= value_threshold AS high_value,
               high_risk AND high_value AS selected
        FROM (SELECT *, quantile_cont(risk, 0.7) OVER () AS risk_threshold,
                     quantile_cont({value_column}, 0.7) OVER () AS value_threshold FROM {source}))"""


_WITH_SEGMENT_FLAGS = f"{WITH_SCORED}, placed AS {_with_segment_flags('scored')}"

SEGMENT = f"{_WITH_SEGMENT_FLAGS} SELECT id, activity, top_category, risk, total_revenue FROM placed WHERE selected"

SEGMENT_SIZE = f"""{_WITH_SEGMENT_FLAGS}
    SELECT count(*) AS n_shoppers, count(*) FILTER (selected) AS n_selected,
           max(risk_threshold) AS risk_threshold, max(value_threshold) AS revenue_threshold FROM placed"""

QUADRANTS = f"""{_WITH_SEGMENT_FLAGS}
    SELECT id, activity, risk, total_revenue,
           CASE WHEN selected THEN 'both' WHEN high_risk THEN 'risk_only' WHEN high_value THEN 'revenue_only'
                ELSE 'neither' END AS quadrant FROM placed"""

_TOP_NUMERIC_FEATURES = (
    "minutes_previous",
    "minutes_current",
    "pages_per_visit",
    "promo_share",
    "categories_per_visit",
)

RISK_PER_VALUE = f"""{_WITH_SEGMENT_FLAGS}, segment AS (SELECT * FROM placed WHERE selected)
    SELECT feature, text_value, number_value, count(*) AS n, avg(risk) AS mean_risk
    FROM (SELECT risk, 'top_category' AS feature, top_category AS text_value, NULL::DOUBLE AS number_value FROM segment
          UNION ALL SELECT risk, feature, NULL, v FROM {steps.unpivot_numeric("segment", _TOP_NUMERIC_FEATURES, "risk")})
    GROUP BY ALL"""

REVENUE_PER_CATEGORY = _WITH_SEGMENT_FLAGS + steps.union_all(
    f"""SELECT top_category, '{period}' AS period, count(*) AS n, avg(revenue_{period}) AS mean_revenue
        FROM placed WHERE selected GROUP BY top_category"""
    for period in REVENUE_PERIODS
)

SEGMENT_COMPARISON = _WITH_SEGMENT_FLAGS + steps.union_all(
    f"""SELECT '{name}' AS feature, count(*) FILTER (selected) AS n_segment, count(*) FILTER (NOT selected) AS n_rest,
               avg({name}) FILTER (selected) AS segment_mean, avg({name}) FILTER (NOT selected) AS rest_mean
        FROM placed"""
    for name in PROFILE_NUMERIC_COLUMNS
)

RISK_DRIVERS = f"""{_WITH_SEGMENT_FLAGS}
    SELECT id, feature, row_number() OVER (PARTITION BY id ORDER BY attribution DESC, feature)::INT AS place,
           attribution AS contribution, risk
    FROM ({CONTRIBUTIONS}) JOIN placed USING (id) WHERE selected AND attribution > 1e-9"""

PROFIT_SEGMENT = f"""{WITH_SCORED}, booked AS (SELECT * FROM scored JOIN {steps.BOOKED_PROFIT} USING (id))
    SELECT id, top_category, risk, profit FROM {_with_segment_flags("booked", "profit")} WHERE selected"""

THRESHOLD_SWEEP = WITH_SCORED + steps.union_all(
    f"""SELECT {risk_pct} AS risk_pct, {revenue_pct} AS revenue_pct, count(*) AS n_selected,
               count(*) FILTER (activity = 'declined') AS n_declined, coalesce(sum(total_revenue), 0) AS revenue
        FROM scored WHERE risk >= (SELECT quantile_cont(risk, {risk_pct / 100}) FROM scored)
                      AND total_revenue >= (SELECT quantile_cont(total_revenue, {revenue_pct / 100}) FROM scored)"""
    for risk_pct in range(50, 100, 10)
    for revenue_pct in range(50, 100, 10)
)

_METRICS = steps.unpivot_numeric("scored", ["risk", "total_revenue"])

METRIC_HISTOGRAMS = f"""{WITH_SCORED}
    SELECT * RENAME (feature AS metric) FROM ({steps.histogram(_METRICS, "feature", "feature", 30)})"""

EXACT_METRIC_DENSITIES = f"""{WITH_SCORED}
    SELECT * RENAME (feature AS metric) FROM ({steps.densities(_METRICS, "feature")})"""

_UPDATED_PROFILES = f"(SELECT * FROM {steps.clean_rows('shopper_profiles', 'merged')} WHERE promo_share > 0)"

SEGMENT_TRANSITIONS = f"""{_WITH_SEGMENT_FLAGS}, latest AS {steps.LATEST_UPDATES},
    merged AS (SELECT * FROM shopper_profiles ANTI JOIN latest USING (id) UNION ALL BY NAME SELECT * FROM latest)
    SELECT id, CASE WHEN a.selected AND b.selected THEN 'stayed' WHEN a.selected THEN 'left' ELSE 'entered' END
                   AS movement, a.risk AS risk_before, b.risk AS risk_after
    FROM placed a FULL JOIN {_with_segment_flags(score_profiles(_UPDATED_PROFILES))} b USING (id) WHERE a.selected OR b.selected"""
