"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.model_inputs`."""

from lapsewatch.plans import preparation_sql as steps
from lapsewatch.plans.features_sql import FEATURE_TABLE
from lapsewatch.schema import CATEGORICAL_COLUMNS, NUMERIC_INPUTS, PROFILE_INPUTS

_RANKED_SHOPPERS = f"""(
    SELECT id, declined,
           row_number() OVER (PARTITION BY declined ORDER BY md5('42:' || id), id) - 1
               - floor(0.25 * count(*) OVER (PARTITION BY declined) + 0.5)::BIGINT AS training_no
    FROM (SELECT id, activity = 'declined' AS declined FROM {steps.SHOPPERS}))"""

SPLIT = f"SELECT id, declined, training_no < 0 AS is_test FROM {_RANKED_SHOPPERS}"
FOLDS = f"SELECT id, declined, (training_no % 5)::INT AS fold FROM {_RANKED_SHOPPERS} WHERE training_no >= 0"


def _impute_with_mode(name: str) -> str:
    mode_query = f"""SELECT p.{name} FROM {steps.DISTINCT_PROFILES} p WHERE p.{name} IS NOT NULL
                    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"""
    return f"coalesce(u.{name}, ({mode_query}))"


IMPUTED_CATEGORIES = f"""
    SELECT update_id, {", ".join(f"{_impute_with_mode(name)} AS {name}" for name in CATEGORICAL_COLUMNS)},
           {" + ".join(f"({_impute_with_mode(name)} IS DISTINCT FROM u.{name})::INT" for name in CATEGORICAL_COLUMNS)} AS n_filled
    FROM {steps.DISTINCT_UPDATES} u"""

INDICATORS = steps.union_all(
    f"""SELECT update_id, '{name}' AS feature, category_value, (own = category_value)::INT AS indicator
        FROM (SELECT update_id, {_impute_with_mode(name)} AS own,
                     unnest((SELECT list_sort(list_distinct(list({name})))[2:] FROM shopper_profiles)) AS category_value
              FROM {steps.DISTINCT_UPDATES} u)"""
    for name in CATEGORICAL_COLUMNS
)


def _build_scaling_query(center: str, spread: str) -> str:
    def scale_column(name: str) -> str:
        fit_values = steps.unpivot_numeric("known", [name])
        return f"""CASE WHEN isfinite({name}::DOUBLE) THEN ({name} - (SELECT {center} FROM {fit_values}))
                   / (SELECT CASE WHEN min(v) < max(v) AND {spread} > 0 THEN {spread} ELSE 1 END FROM {fit_values}) END"""

    return f"""
        WITH known AS {steps.DISTINCT_PROFILES}
        SELECT update_id, {", ".join(f"{scale_column(name)} AS {name}" for name in PROFILE_INPUTS)}
        FROM {steps.DISTINCT_UPDATES}"""


MINMAX_SCALED = _build_scaling_query("min(v)", "max(v) - min(v)")
STANDARD_SCALED = _build_scaling_query("avg(v)", "stddev_pop(v)")
ROBUST_SCALED = _build_scaling_query(
    "median(v)", "quantile_cont(v, 0.75) - quantile_cont(v, 0.25)"
)

_INDICATOR_INPUTS = (
    f"""SELECT id, '{name}=' || level AS input_name, ({name} = level)::INT::DOUBLE AS input_value, declined, is_test
        FROM (SELECT *, unnest((SELECT list_sort(list_distinct(list({name})))[2:] FROM shoppers WHERE NOT is_test))
                        AS level FROM shoppers)"""
    for name in CATEGORICAL_COLUMNS
)
_SCALED_INPUTS = (
    f"""SELECT id, '{name}', (v - a) / coalesce(nullif(b - a, 0), 1), declined, is_test
        FROM (SELECT *, min(v) FILTER (NOT is_test) OVER () AS a, max(v) FILTER (NOT is_test) OVER () AS b
              FROM (SELECT *, coalesce({name}, 0)::DOUBLE AS v FROM shoppers))"""
    for name in NUMERIC_INPUTS
)

ENCODED_INPUTS = f"""
    WITH shoppers AS (SELECT * FROM ({FEATURE_TABLE}) JOIN ({SPLIT}) USING (id))
    {steps.union_all([*_INDICATOR_INPUTS, *_SCALED_INPUTS])}"""
