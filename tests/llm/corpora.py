"""Builders for small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re
import string
from itertools import combinations

import duckdb
from pyspark.sql.functions import lit

from lapsewatch.sources.storage import create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi nu ta ri so".split(),
    "bb": "sch ein ung ber ach ö tz".split(),
    "cc": "жи ла ру ко ве да ны".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score label lang_pred ids n_tokens decoded n_words kept limits size key copies digest region signatures
    fingerprint component_id weight target row n_chars _counts _limits _language _salt _source""".split()


def prose(rng, length, lang="aa"):
    """Generate text from synthetic words mixed with a few English stop words."""
    synthetic_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(length)
    )
    return " ".join(
        rng.choice(["the", "of", "a"]) if rng.random() < 0.2 else word
        for word in synthetic_words
    )


def apply_random_edits(rng, text, n_edits):
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = prose(rng, 1)
    return " ".join(tokens)


_DUPLICATE_TEXT = prose(random.Random(1), 60)
LONG_TEXT = prose(random.Random(2), 160_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\n\v\f\r", "aa", None),
    (4, "one", None, "web"),
    (5, "12 345 !?", "aa", "web"),
    (6, "ÀÉ Straße x \U0001f9f6 é \x00 İ\n\nsame line\nsame line", "bb", "web"),
    (7, _DUPLICATE_TEXT, "aa", "web"),
    (7, _DUPLICATE_TEXT, "aa", "web"),
    (-(2**62), _DUPLICATE_TEXT, "aa", "books"),
    (2**62 + 1, LONG_TEXT, "aa", "books"),
    (9, "x" * 5_000 + "y", "aa", "books"),
    (None, _DUPLICATE_TEXT, "aa", "web"),
]


def frame(spark, rows, schema=SCHEMA):
    return create_small_df(spark, rows, schema).coalesce(2)


def create_documents_df(spark, texts):
    return frame(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_input_preserved(result_df, input_df, added_columns):
    """Assert that all input rows and columns are preserved, except that ``added_columns`` overwrite existing ones."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    columns = [name for name in input_df.columns if name not in added_columns]
    assert sorted(result_df.select(columns).collect(), key=repr) == sorted(
        input_df.select(columns).collect(), key=repr
    )


def words(text, lower=False):
    translation_table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(translation_table))


def brute_force_components(sets, threshold_pct):
    """Map each id to (smallest id in its connected component, degree) using all-pairs Jaccard similarity."""
    neighbors = {key: set() for key in sets}
    for (left_id, a), (right_id, b) in combinations(sets.items(), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b))
            >= threshold_pct * (len(a) + len(b) - overlap)
        ):
            neighbors[left_id].add(right_id)
            neighbors[right_id].add(left_id)
    components = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in components:
                components[key] = root
                stack += neighbors[key]
    return {key: (components[key], len(neighbors[key])) for key in sets}


def query_documents(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()
