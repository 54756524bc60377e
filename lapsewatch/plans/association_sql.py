"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.association`."""

from collections.abc import Mapping

from lapsewatch.plans import preparation_sql as steps
from lapsewatch.plans.features_sql import FEATURE_TABLE
from lapsewatch.schema import PERIOD_COLUMNS, PROFILE


def _chi_squares(source: str, column_types: Mapping[str, str]) -> str:
    def build_levels_query(name: str, data_type: str) -> str:
        value_range = f"nullif(max({name}) OVER () - min({name}) OVER (), 0)"
        binned = f"least(9, floor(coalesce(10 * ({name}::DOUBLE - min({name}) OVER ()) / {value_range}, 0) + 1e-9))::VARCHAR"
        level = name if data_type == "string" else binned
        return f"SELECT id, '{name}' AS name, {level} AS level FROM source WHERE {steps.is_present(name, data_type)}"

    columns = [name for name in column_types if name != "id"]
    return f"""
        WITH source AS {source},
        levels AS ({steps.union_all(build_levels_query(name, column_types[name]) for name in columns)}),
        cells AS (SELECT x.name AS col_a, y.name AS col_b, x.level AS a, y.level AS b, count(*) AS observed
                  FROM levels x JOIN levels y ON x.id = y.id AND x.name < y.name GROUP BY ALL),
        sizes AS (SELECT col_a, col_b, sum(observed)::BIGINT AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS k
                  FROM cells GROUP BY ALL),
        statistics AS (
            SELECT col_a, col_b, n, r, k,
                   sum(pow(coalesce(observed, 0) - across * down / n, 2) / (across * down / n)) AS chi2
            FROM (SELECT col_a, col_b, a, sum(observed) AS across FROM cells GROUP BY ALL)
            JOIN (SELECT col_a, col_b, b, sum(observed) AS down FROM cells GROUP BY ALL) USING (col_a, col_b)
            JOIN sizes USING (col_a, col_b) LEFT JOIN cells USING (col_a, col_b, a, b)
            GROUP BY col_a, col_b, n, r, k)
        SELECT col_a, col_b, coalesce(n, 0) AS n, coalesce(r, 0) AS r, coalesce(k, 0) AS k,
               CASE WHEN r > 1 AND k > 1 THEN chi2 END AS chi2
        FROM (SELECT col_a, unnest({columns}) AS col_b FROM (SELECT unnest({columns}) AS col_a))
        LEFT JOIN statistics USING (col_a, col_b) WHERE col_a < col_b"""


def _single_auc(name: str, data_type: str) -> str:
    scored = f"""(SELECT '{name}' AS feature, {name} AS score, activity = 'declined' AS positive
                  FROM {steps.DISTINCT_PROFILES} WHERE activity IS NOT NULL AND {steps.is_present(name, data_type)})"""
    return f"""
        SELECT '{name}' AS feature, coalesce(max(n_positive), 0) AS n_positive,
               coalesce(max(n_negative), 0) AS n_negative, max(auc) AS auc
        FROM {steps.rank_auc(scored, "feature")}"""


PROFILE_CHI_SQUARES = _chi_squares(steps.DISTINCT_PROFILES, PROFILE)
FEATURE_CHI_SQUARES = _chi_squares(
    f"({FEATURE_TABLE})", PROFILE | dict.fromkeys(PERIOD_COLUMNS, "double")
)
SINGLE_FEATURE_AUCS = steps.union_all(
    _single_auc(name, data_type)
    for name, data_type in PROFILE.items()
    if data_type != "string"
)
