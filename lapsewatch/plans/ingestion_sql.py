"""DuckDB reference queries for the jobs in :mod:`lapsewatch.plans.ingestion`."""

from lapsewatch.plans.preparation_sql import clean_rows, build_feature_table
from lapsewatch.schema import EXPORT_KINDS

_NUMBER_PATTERN = "' *-?[0-9]{1,18}([.][0-9]+)? *'"

# Splitting a line on quotes puts the unquoted segments at odd (1-based) indices. Delimiters in
# those segments are replaced with newlines, which are safe to split on as no line contains one.
_PARSED_EXPORTS_CTE = """
    WITH listed AS (
        SELECT file_id, list_filter(regexp_split_to_array(
                   regexp_replace(file_text, '^' || chr(65279), ''), '\\r?\\n'), lambda line: line != '') AS texts
        FROM export_files),
    lines AS (SELECT file_id, generate_subscripts(texts, 1) - 1 AS row_no,
                     string_split(unnest(texts), '"') AS parts FROM listed),
    dialects AS (
        SELECT file_id, word, mark
        FROM (SELECT file_id, array_to_string(list_filter(parts, lambda part, i: i % 2 = 1), '') AS bare,
                     unnest(['comma', 'semicolon', 'tab', 'pipe']) AS word,
                     unnest([',', ';', chr(9), '|']) AS mark, unnest([1, 2, 3, 4]) AS preference
              FROM lines WHERE row_no = 0)
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY len(string_split(bare, mark)) DESC, preference) = 1),
    records AS (
        SELECT file_id, row_no, word, len(parts) % 2 = 0 AS unclosed,
               string_split(array_to_string(list_transform(
                   parts, lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, mark, chr(10)) ELSE part END), '"'),
                   chr(10)) AS written
        FROM lines JOIN dialects USING (file_id)),
    shapes AS (
        SELECT file_id, word, max(len(written)) FILTER (row_no = 0) AS width, count(*) - 1 AS height,
               NOT bool_or(unclosed) AND max(len(written)) = width AS loads
        FROM records GROUP BY file_id, word),
    fields AS (
        SELECT file_id, row_no, column_no,
               CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS text
        FROM (SELECT file_id, row_no, generate_subscripts(written, 1) AS column_no, unnest(written) AS field
              FROM records JOIN shapes USING (file_id) WHERE loads))"""


def typed_exports(kind: str) -> str:
    """Build a query that casts the data rows of successfully loaded ``kind`` files to their schema."""
    casts = {
        "string": "nullif(text, '')",
        "double": f"CASE WHEN regexp_full_match(text, {_NUMBER_PATTERN}) THEN try_cast(text AS DOUBLE) END",
        "bigint": f"CASE WHEN regexp_full_match(text, {_NUMBER_PATTERN}) THEN try_cast(split_part(text, '.', 1) AS BIGINT) END",
    }
    columns = (
        f"max({casts[data_type]}) FILTER (header = '{name}') AS {name}"
        for name, data_type in EXPORT_KINDS[kind].items()
    )
    return f"""{_PARSED_EXPORTS_CTE},
        headers AS (SELECT file_id, replace(lower(text), ' ', '_') AS header, min(column_no) AS column_no
                    FROM fields WHERE row_no = 0 GROUP BY ALL)
        SELECT file_id, row_no, {", ".join(columns)}
        FROM fields LEFT JOIN headers USING (file_id, column_no)
        WHERE row_no > 0 AND file_id IN (SELECT file_id FROM export_files WHERE kind = '{kind}')
        GROUP BY file_id, row_no"""


FILE_STATUSES = f"""{_PARSED_EXPORTS_CTE}
    SELECT file_id, kind,
           CASE WHEN file_text IS NULL THEN 'missing' WHEN loads IS NULL THEN 'empty'
                WHEN loads THEN 'loaded' ELSE 'malformed' END AS status,
           CASE WHEN loads THEN word END AS delimiter, CASE WHEN loads THEN width::INT END AS n_columns,
           CASE WHEN loads THEN height ELSE 0 END AS n_rows
    FROM export_files LEFT JOIN shapes USING (file_id)"""

TYPED_PROFILES = typed_exports("profile")

INFERRED_SCHEMAS = f"""{_PARSED_EXPORTS_CTE}
    SELECT file_id, column_no::INT AS column_no, max(replace(lower(text), ' ', '-')) FILTER (row_no = 0) AS column_name,
           CASE WHEN bool_and(regexp_full_match(filled, ' *-?[0-9]{{1,18}} *')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(filled, {_NUMBER_PATTERN})) THEN 'double' ELSE 'string' END AS dtype,
           count(filled) AS n_present
    FROM (SELECT *, CASE WHEN row_no > 0 THEN nullif(text, '') END AS filled FROM fields)
    GROUP BY file_id, column_no"""

EXPORT_POSTINGS = clean_rows("shopper_revenue", f"({typed_exports('revenue')})")

EXPORT_FEATURE_TABLE = build_feature_table(
    f"(SELECT * FROM {clean_rows('shopper_profiles', f'({TYPED_PROFILES})')} QUALIFY count(*) OVER (PARTITION BY id) = 1)",
    EXPORT_POSTINGS,
    clean_rows("shopper_minutes", f"({typed_exports('minutes')})"),
)
