"""Generators for small shop datasets used in tests. All rows, including the corrupted ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapsewatch.schema import EXPORT_KINDS, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
GUEST_ID = 7
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
CATEGORY_VALUES = [
    "Tea, coffee",
    "tea, coffee",
    'Vinyl 12"',
    "Пряжа",
    "décor",
    "décor",
    "",
    "a.b`c'${d}\\",
]
CATEGORY_VALUES += ["\U0001f9f6 yarn", "ｙarn", "x" * 600]
PROFIT_TEXTS = [
    "4,16",
    "4.16",
    " 3 ",
    "-0,2",
    "",
    "n/a",
    "1,234.5",
    "−1",
    "1e3",
    "2,",
    ",5",
    "5\n",
    "\t5",
    "٣",
    None,
]

EDGE_CASE_FILES = [
    None,
    "",
    "﻿",
    "\r\n\n",
    "id,period,revenue",
    '﻿\r\nID;Period;Revenue\r\n\r\n1;current;5.5\r\n2;"cur;rent";-0.0\r\n2;"cur;rent";0',
    'id,period,revenue\n1,"current,5\n2,current",6',
    "id,period,revenue\n1,current,5,",
    "id\tperiod\trevenue\n3\tcurrent\n\t\t\n 4.9 \tearlier\t 7 \n-0.5\tearlier\t1e3",
    '"a,b,c,d"|id|period|revenue|ID\nx|5|"say ""hi"""|"8.25"|6\ny|""|current|1\r',
    "id,period;revenue\n1,2;3",
    "revenue\n1234567890123456789\n123456789012345678.5\n+1\n.5\n5.\nNaN",
    'Id,Примечание Ё,period,revenue, id \n999999999999999999.9,a"b,c"d,previous,100000.01, \n',
    " \n \n",
]


def generate_profile(rng, shopper_id, corruption_rate=0.0):
    """Generate a profile whose label depends on pages per visit and promo share; each field may be corrupted."""
    pages = rng.randint(1, 15)
    promo = rng.choice([0.0, -0.0, 0.1, 0.2, 0.25, 0.3, 0.45, 0.9, 0.95, 1.0])
    declined = rng.random() < 1 / (1 + math.exp(0.5 * pages - 2 * promo - 2.5))
    row = {
        "activity": (
            "declined" if declined else rng.choice(["stable"] * 15 + ["Stable", ""])
        ),
        "service_type": rng.choice(
            ["standard"] * 4 + ["premium"] * 3 + ["standardd", "standarddd", "premium "]
        ),
        "allow_contact": rng.choice(["yes", "yes", "no", "y"]),
        "top_category": rng.choice(CATEGORY_VALUES + CATEGORY_VALUES[:1] * 5),
        "marketing_6m": rng.randint(1, 60) / 10,
        "marketing_current": rng.randint(0, 5),
        "tenure_days": rng.randint(30, 1500),
        "promo_share": promo,
        "categories_per_visit": rng.randint(1, 6),
        "unpaid_items": rng.choice([0] * 9 + [4]),
        "service_errors": 3,
        "pages_per_visit": pages,
    }
    for name, value in row.items():
        if rng.random() < corruption_rate:
            row[name] = (
                rng.choice(NULL_AND_NON_FINITE_VALUES)
                if isinstance(value, float)
                else None
            )
    return (shopper_id, *row.values())


def to_delimited_text(columns, rows, delimiter=",", line_end="\n"):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if delimiter in text or '"' in text
            else text
        )

    return line_end.join(
        delimiter.join(map(format_field, row)) for row in [columns, *rows]
    )


def generate_export_files(rng, rows_by_kind, rows_per_file=70):
    """Generate ``(kind, text)`` files with mixed CSV dialects, shuffled columns and varied header styles."""
    files = []
    for kind, rows in rows_by_kind.items():
        names = list(EXPORT_KINDS[kind])
        for start in range(0, len(rows), rows_per_file):
            column_order = rng.sample(range(len(names)), len(names))
            format_header = rng.choice(
                [str, str.upper, lambda name: name.capitalize().replace("_", " ")]
            )
            body = [
                [row[i] for i in column_order]
                for row in rows[start : start + rows_per_file]
            ]
            header = [format_header(names[i]) for i in column_order]
            files.append(
                (
                    kind,
                    to_delimited_text(
                        header, body, rng.choice(",;\t|"), rng.choice(["\n", "\r\n"])
                    ),
                )
            )
    return files


def generate_edge_case_tables(seed=1, shoppers=300):
    """Generate all tables with nulls, non-finite numbers, duplicates, ties, very large IDs and a hot key."""
    rng = random.Random(seed)
    ids = [*range(-5, shoppers), 2**59 + 1, 2**59 + 2, 2**59 + 3]

    def random_id():
        return (
            GUEST_ID
            if rng.random() < 1 / 3
            else rng.choice([*ids, None, *range(9000, 9020)])
        )

    def with_duplicates(rows):
        return rng.sample(
            rows + rows[::4] + rows[:1] * 100, len(rows) + len(rows[::4]) + 100
        )

    def random_amount():
        edge_cases = [
            *NULL_AND_NON_FINITE_VALUES,
            0.0,
            -0.0,
            100000.0,
            100000.01,
            5e6,
            -250.5,
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else rng.randint(1, 900_000) / 100
        )

    def random_timestamp():
        return (
            None
            if rng.random() < 0.05
            else datetime(2025, 3, 1) + timedelta(hours=12 * rng.randint(0, 9))
        )

    periods = (
        ["earlier", "previous", "current"] * 6
        + ["previuos"] * 3
        + ["Current", "xpreviuos", "", None]
    )
    profiles = with_duplicates(
        [generate_profile(rng, shopper_id, 0.01) for shopper_id in ids]
    )
    revenue = [
        (random_id(), rng.choice(periods), random_amount()) for _ in range(6 * shoppers)
    ]
    revenue = with_duplicates(
        revenue + [(8000, "current", amount) for amount in (0.1, 0.2, -0.3)]
    )
    minutes = [
        (random_id(), rng.choice(periods), rng.choice([None, *range(30)]))
        for _ in range(5 * shoppers)
    ]
    profit = with_duplicates(
        [
            (random_id(), rng.choice(PROFIT_TEXTS + [f"{n},5" for n in range(20)]))
            for _ in ids * 2
        ]
    )
    updates = with_duplicates(
        [
            (i, random_timestamp(), *generate_profile(rng, random_id(), 0.03))
            for i in range(shoppers)
        ]
    )

    conflicting = [generate_profile(rng, shopper_id) for shopper_id in ids[::40]]
    files = generate_export_files(
        rng, {"profile": profiles + conflicting, "revenue": revenue, "minutes": minutes}
    )
    files += files[:2] + [
        (kind, text) for kind in EXPORT_KINDS for text in EDGE_CASE_FILES
    ]
    return {
        "shopper_profiles": profiles,
        "shopper_revenue": revenue,
        "shopper_minutes": with_duplicates(minutes),
        "shopper_profit": profit,
        "profile_updates": updates,
        "export_files": [
            (file_id, kind, f"{file_id}_{kind}.csv", text)
            for file_id, (kind, text) in enumerate(files)
        ],
    }


def write_part(data_dir, table, rows, part_index=0):
    """Write one Parquet part file to a table's directory."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part_index}.parquet"
    )


def write_shop(data_dir, tables, num_parts=3):
    """Write each table as ``num_parts`` Parquet files. Tables missing from ``tables`` are written empty."""
    for table in TABLES:
        for part_index in range(num_parts):
            write_part(
                data_dir,
                table,
                tables.get(table, [])[part_index::num_parts],
                part_index,
            )
    return str(data_dir)
