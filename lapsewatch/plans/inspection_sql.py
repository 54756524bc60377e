"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.inspection`."""

from lapsewatch.plans.preparation_sql import clean_rows, is_present, union_all
from lapsewatch.schema import SHOPPER_TABLES

_COLUMNS = [
    (table, name, dtype)
    for table, columns in SHOPPER_TABLES.items()
    for name, dtype in columns.items()
]

COLUMN_SUMMARIES = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS dtype, count(*) AS n_rows,
               count(*) FILTER (is_there) AS n_present, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
               quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
               max(v) AS max_value
        FROM (SELECT {is_present(name, dtype)} AS is_there,
                     CASE WHEN is_there THEN {"NULL" if dtype == "string" else name}::DOUBLE END AS v FROM {table})"""
    for table, name, dtype in _COLUMNS
)

LARGEST_POSTINGS = """
    SELECT row_number() OVER (ORDER BY revenue DESC, id NULLS LAST, period NULLS LAST)::INT AS place, *
    FROM shopper_revenue WHERE isfinite(revenue) QUALIFY place <= 5"""

DISTINCT_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               {name if dtype == "string" else "NULL"}::VARCHAR AS text_value,
               {name if dtype == "bigint" else "NULL"}::BIGINT AS whole_value,
               {name if dtype == "double" else "NULL"}::DOUBLE AS float_value, count(*) AS n
        FROM {clean_rows(table)} GROUP BY {name}"""
    for table, name, dtype in _COLUMNS
    if table != "shopper_profit"
)

EXACT_DISTINCT_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_present,
               count(DISTINCT {name}) AS n_distinct FROM {table} WHERE {is_present(name, dtype)}"""
    for table, name, dtype in _COLUMNS
)

KEY_COVERAGE = union_all(
    f"""WITH ids AS (SELECT id, count(*) AS n, count(DISTINCT t) AS n_different FROM {table} t
                     WHERE id IS NOT NULL GROUP BY id)
        SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(id) AS n_null_ids,
               count(DISTINCT id) AS n_ids, (SELECT coalesce(max(n), 0) FROM ids) AS max_rows_per_id,
               (SELECT count(*) FROM ids WHERE n_different != {expected_rows_per_id}) AS n_ids_off,
               (SELECT count(*) FROM (SELECT id FROM ids EXCEPT SELECT id FROM shopper_profiles)) AS n_orphans,
               (SELECT count(*) FROM (SELECT id FROM shopper_profiles EXCEPT SELECT id FROM ids)) AS n_absent
        FROM {table}"""
    for table, expected_rows_per_id in zip(SHOPPER_TABLES, (1, 3, 2, 1))
)
