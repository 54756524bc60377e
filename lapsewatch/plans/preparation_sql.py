"""DuckDB SQL for the shared preparation steps, used to compose the other ``_sql`` modules.

The queries favour readability over performance and share no logic with the Spark code.
"""

from collections.abc import Iterable

from lapsewatch.schema import TABLES


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def is_present(name: str, data_type: str) -> str:
    return (
        f"coalesce(isfinite({name}), false)"
        if data_type == "double"
        else f"{name} IS NOT NULL"
    )


def is_complete(table: str) -> str:
    return " AND ".join(is_present(*column) for column in TABLES[table].items())


def clean_rows(table: str, source: str | None = None) -> str:
    """Build a subquery selecting complete, distinct rows from ``table`` or a ``source`` with its columns."""
    return f"(SELECT DISTINCT {', '.join(TABLES[table])} FROM {source or table} WHERE {is_complete(table)})"


def unpivot_numeric(source: str, columns: Iterable[str], id_columns: str = "id") -> str:
    """Build a subquery that unpivots finite numeric values into ``(id_columns, feature, v)`` rows."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS feature, {name}::DOUBLE AS v FROM {source} WHERE isfinite({name}::DOUBLE)"
        for name in columns
    )
    return f"({union_all(selects)})"


def fix_profile_spelling(profiles: str) -> str:
    return f"(SELECT * REPLACE (replace(service_type, 'standardd', 'standard') AS service_type) FROM {profiles})"


def impute_posting_outliers(postings: str) -> str:
    return f"""(
        SELECT id, period, p.revenue AS raw_revenue,
               CASE WHEN p.revenue > 100000 THEN median(p.revenue) OVER () ELSE p.revenue END AS revenue,
               p.revenue > 100000 AS replaced
        FROM {postings} p)"""


def monthly_revenue(postings: str) -> str:
    return f"""(
        SELECT id,
               round(coalesce(sum(revenue) FILTER (period = 'earlier'), 0), 6) AS revenue_earlier,
               round(coalesce(sum(revenue) FILTER (period = 'previous'), 0), 6) AS revenue_previous,
               round(coalesce(sum(revenue) FILTER (period = 'current'), 0), 6) AS revenue_current
        FROM {impute_posting_outliers(postings)} GROUP BY id
        HAVING revenue_earlier != 0 OR revenue_previous != 0 OR revenue_current != 0)"""


def monthly_minutes(minutes: str) -> str:
    return f"""(
        SELECT id,
               coalesce(sum(minutes) FILTER (period != 'current'), 0)::BIGINT AS minutes_previous,
               coalesce(sum(minutes) FILTER (period = 'current'), 0)::BIGINT AS minutes_current
        FROM {minutes} WHERE period IN ('previous', 'previuos', 'current') GROUP BY id)"""


def build_feature_table(profiles: str, postings: str, minutes: str) -> str:
    return f"""
        SELECT * FROM {fix_profile_spelling(profiles)}
        LEFT JOIN {monthly_revenue(postings)} USING (id) LEFT JOIN {monthly_minutes(minutes)} USING (id)
        WHERE promo_share > 0"""


def rank_auc(scored: str, group_by: str) -> str:
    """Build a subquery computing rank-sum AUC per group from ``(group_by, score, positive)`` rows."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
               (sum(midrank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS midrank FROM {scored})
        GROUP BY {group_by})"""


def histogram(source: str, edges_by: str, group_by: str, bins: int) -> str:
    """Build a histogram query for ``v`` per ``group_by``, sharing bin edges within each ``edges_by`` group."""
    return f"""
        WITH points AS (SELECT * FROM {source}),
        edges AS (SELECT {edges_by}, min(v) - (min(v) = max(v))::INT * 0.5 AS a,
                         max(v) + (min(v) = max(v))::INT * 0.5 AS b FROM points GROUP BY ALL)
        SELECT {group_by}, bin::INT AS bin, a + bin * (b - a) / {bins} AS lo, a + (bin + 1) * (b - a) / {bins} AS hi,
               count(*) FILTER (least({bins - 1}, floor({bins} * (v - a) / (b - a) + 1e-9)) = bin) AS n
        FROM (SELECT *, unnest(range({bins})) AS bin FROM points JOIN edges USING ({edges_by}))
        GROUP BY {group_by}, bin, a, b"""


def densities(source: str, group_by: str) -> str:
    """Build a query for the exact Gaussian KDE of ``v`` per ``group_by``, on a grid shared per feature."""
    return f"""
        WITH points AS (SELECT * FROM {source}),
        edges AS (SELECT feature, min(v) AS a, max(v) AS b FROM points GROUP BY ALL),
        curves AS (SELECT {group_by}, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
                   FROM points GROUP BY ALL HAVING min(v) < max(v)),
        terms AS (SELECT *, unnest(range(200))::INT AS grid_point
                  FROM (SELECT {group_by}, v, count(*) AS copies FROM points GROUP BY ALL)
                  JOIN curves USING ({group_by}) JOIN edges USING (feature)),
        means AS (SELECT {group_by}, grid_point, x, bandwidth,
                         sum(copies * exp(-pow((x - v) / bandwidth, 2) / 2)) / sum(copies)
                             / (bandwidth * sqrt(2 * pi())) AS density
                  FROM (SELECT *, a + grid_point * (b - a) / 199 AS x FROM terms)
                  GROUP BY {group_by}, grid_point, x, bandwidth)
        SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM means"""


DISTINCT_PROFILES = "(SELECT DISTINCT * FROM shopper_profiles)"
DISTINCT_UPDATES = "(SELECT DISTINCT * FROM profile_updates)"
PROFILES = clean_rows("shopper_profiles")
POSTINGS = clean_rows("shopper_revenue")
MINUTES = clean_rows("shopper_minutes")
SHOPPERS = f"(SELECT * FROM {fix_profile_spelling(PROFILES)} WHERE promo_share > 0)"

LATEST_UPDATES = """(
    SELECT * FROM profile_updates WHERE id IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, update_id DESC) = 1)"""

PARSED_PROFIT = f"""(
    SELECT id, profit_text,
           CASE WHEN NOT malformed THEN try_cast(replace(profit_text, ',', '.') AS DOUBLE) END AS profit, malformed
    FROM (SELECT id, profit AS profit_text,
                 NOT regexp_full_match(trim(profit, ' '), '-?[0-9]+([.,][0-9]+)?') AS malformed
          FROM {clean_rows("shopper_profit")}))"""

BOOKED_PROFIT = f"""(
    SELECT id, count(*) AS n_postings, round(sum(profit), 6) AS profit
    FROM {PARSED_PROFIT} WHERE NOT malformed GROUP BY id)"""
