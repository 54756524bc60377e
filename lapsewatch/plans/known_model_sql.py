"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.known_model`."""

from lapsewatch.plans import preparation_sql as steps

_WEIGHTS = {
    "marketing_current": 1,
    "promo_share": 0.5,
    "pages_per_visit": -0.125,
    "minutes_current": 0.001,
}
_MARGIN = " + ".join(
    ["-2", *(f"({weight})::DOUBLE * {name}" for name, weight in _WEIGHTS.items())]
)


def score_profiles(shoppers: str) -> str:
    """Build a subquery that adds monthly totals, margin and risk to shopper profiles."""
    return f"""(
        SELECT *, round({_MARGIN}, 6) AS margin, 1 / (1 + exp(-margin)) AS risk,
               round(revenue_earlier + revenue_previous + revenue_current, 6) AS total_revenue
        FROM (SELECT s.*, coalesce(minutes_previous, 0) AS minutes_previous,
                     coalesce(minutes_current, 0) AS minutes_current, coalesce(r.e, 0) AS revenue_earlier,
                     coalesce(r.p, 0) AS revenue_previous, coalesce(r.c, 0) AS revenue_current
              FROM {shoppers} s LEFT JOIN {steps.monthly_minutes(steps.MINUTES)} USING (id)
              LEFT JOIN (SELECT id, sum(revenue) FILTER (period = 'earlier') AS e,
                                sum(revenue) FILTER (period = 'previous') AS p,
                                sum(revenue) FILTER (period = 'current') AS c
                         FROM {steps.impute_posting_outliers(steps.POSTINGS)} GROUP BY id) r USING (id)))"""


WITH_SCORED = f"WITH scored AS {score_profiles(steps.SHOPPERS)}"

SCORES = f"{WITH_SCORED} SELECT id, activity, margin, risk, total_revenue FROM scored"

_IN_CATEGORY_AND_OVERALL = """(
    SELECT unnest([top_category, NULL]) AS top_category, risk AS score, activity = 'declined' AS positive
    FROM scored)"""

AUC_PER_CATEGORY = f"{WITH_SCORED} SELECT * FROM {steps.rank_auc(_IN_CATEGORY_AND_OVERALL, 'top_category')}"

CONTRIBUTIONS = steps.union_all(
    f"""SELECT id, '{name}' AS feature, {name}::DOUBLE AS input_value,
               ({weight})::DOUBLE * ({name} - avg({name}) OVER ()) AS attribution,
               avg({_MARGIN}) OVER () AS base_value
        FROM scored""" for name, weight in _WEIGHTS.items()
)

ATTRIBUTIONS = f"{WITH_SCORED} {CONTRIBUTIONS}"
