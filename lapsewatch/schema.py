"""Table schemas, column names and business constants for the shop's exports."""

from collections.abc import Mapping

KEY = "id"
ACTIVITY = "activity"
DECLINED = "declined"
STABLE = "stable"

# The boolean column that models predict: whether activity is "declined".
LABEL = "declined"

PROFILE = {
    "id": "bigint",
    "activity": "string",
    "service_type": "string",
    "allow_contact": "string",
    "top_category": "string",
    "marketing_6m": "double",
    "marketing_current": "bigint",
    "tenure_days": "bigint",
    "promo_share": "double",
    "categories_per_visit": "bigint",
    "unpaid_items": "bigint",
    "service_errors": "bigint",
    "pages_per_visit": "bigint",
}
REVENUE = {"id": "bigint", "period": "string", "revenue": "double"}
MINUTES = {"id": "bigint", "period": "string", "minutes": "bigint"}
PROFIT = {"id": "bigint", "profit": "string"}
UPDATE = {"update_id": "bigint", "exported_at": "timestamp_ntz", **PROFILE}
EXPORT = {
    "file_id": "bigint",
    "kind": "string",
    "file_name": "string",
    "file_text": "string",
}

SHOPPER_TABLES = {
    "shopper_profiles": PROFILE,
    "shopper_revenue": REVENUE,
    "shopper_minutes": MINUTES,
    "shopper_profit": PROFIT,
}
TABLES = {**SHOPPER_TABLES, "profile_updates": UPDATE, "export_files": EXPORT}
EXPORT_KINDS = {
    "profile": PROFILE,
    "revenue": REVENUE,
    "minutes": MINUTES,
    "profit": PROFIT,
}

REVENUE_PERIODS = ("earlier", "previous", "current")
MINUTES_PERIODS = ("previous", "current")
REVENUE_COLUMNS = tuple(f"revenue_{period}" for period in REVENUE_PERIODS)
MINUTES_COLUMNS = tuple(f"minutes_{period}" for period in MINUTES_PERIODS)
PERIOD_COLUMNS = REVENUE_COLUMNS + MINUTES_COLUMNS

CATEGORICAL_COLUMNS = ("service_type", "allow_contact", "top_category")
PROFILE_NUMERIC_COLUMNS = tuple(
    name for name, dtype in PROFILE.items() if dtype != "string" and name != KEY
)
PROFILE_INPUTS = tuple(
    name for name in PROFILE_NUMERIC_COLUMNS if name != "marketing_6m"
)
NUMERIC_INPUTS = PROFILE_INPUTS + PERIOD_COLUMNS

# Known misspellings in the exports, with their corrections.
SERVICE_TYPE_FIXES = {"standardd": "standard"}
PERIOD_FIXES = {"previuos": "previous"}

# A single posting above this amount is a data entry error.
REVENUE_LIMIT = 100_000

# Monetary sums are rounded to this many decimals so that floating-point summation order cannot affect ties.
DECIMALS = 6

SEED = 42


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
