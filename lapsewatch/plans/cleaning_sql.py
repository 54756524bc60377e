"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.cleaning`."""

from lapsewatch.plans import preparation_sql as steps

CLEAN_PROFILES = f"SELECT * FROM {steps.fix_profile_spelling(steps.PROFILES)}"
REPAIRED_POSTINGS = f"SELECT * FROM {steps.impute_posting_outliers(steps.POSTINGS)}"
PARSED_PROFIT = f"SELECT * FROM {steps.PARSED_PROFIT}"

_REPAIRS = {
    "shopper_profiles": "contains(service_type, 'standardd')",
    "shopper_revenue": "revenue > 100000",
    "shopper_minutes": "contains(period, 'previuos')",
    "shopper_profit": "false",
}
_REJECTED = {
    "shopper_profit": f"(SELECT count(*) FROM {steps.PARSED_PROFIT} WHERE malformed)"
}

CLEANING_ACCOUNT = steps.union_all(
    f"""SELECT '{table}' AS table_name, n_in, n_in - n_complete AS n_missing, n_complete - n_kept AS n_repeats,
               n_rejected, n_repaired, n_kept - n_rejected AS n_out
        FROM (SELECT (SELECT count(*) FROM {table}) AS n_in,
                     (SELECT count(*) FROM {table} WHERE {steps.is_complete(table)}) AS n_complete,
                     {_REJECTED.get(table, 0)}::BIGINT AS n_rejected,
                     count(*) AS n_kept, count(*) FILTER ({repair_condition}) AS n_repaired
              FROM {steps.clean_rows(table)})"""
    for table, repair_condition in _REPAIRS.items()
)
