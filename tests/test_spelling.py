import random
from collections import Counter

from lapsewatch.operators.spelling import suggest_spellings
from lapsewatch.plans.inspection import FEATURE_SOURCES, find_misspelt_categories
from lapsewatch.schema import TABLES
from lapsewatch.sources.storage import create_small_df
from tests import brute, shops
from tests.compare import assert_same_rows

LETTERS = "ab я\U0001f9f6"


def reference_suggestions(counts):
    for spelling, n in counts.items():
        candidates = (
            value
            for value, count in counts.items()
            if count > n and abs(len(value) - len(spelling)) <= 2
        )
        ranked = sorted(
            (brute.edit_distance(spelling, value), -counts[value], value)
            for value in candidates
        )
        if ranked and ranked[0][0] <= 2:
            yield spelling, n, ranked[0][2], -ranked[0][1], ranked[0][0]


def inject_typo(rng, text):
    position = rng.randint(0, len(text))
    return (
        text[:position]
        + rng.choice(["", *LETTERS])
        + text[position + rng.randint(0, 1) :]
    )


def test_suggestions_match_brute_force(spark):
    # Generate synthetic words of varying lengths, with up to three typos injected at random positions.
    rng, rows = random.Random(0), []
    for length in [*range(28), 37, 50, 130]:
        word = "".join(rng.choices(LETTERS, k=length))
        rows += [(length, word)] * 9 + [
            (length, text) for text in (word + "bb", "bb" + word, word[2:], word[:-2])
        ]
        for num_edits in [1, 2, 2, 2, 3] * 6:
            text = word
            for _ in range(num_edits):
                text = inject_typo(rng, text)
            rows += [(length, text)] * rng.randint(1, 2)
    group_counts = {
        length: Counter(text for group, text in rows if group == length)
        for length, _ in rows
    }
    expected = [
        (length, *suggestion)
        for length, counts in group_counts.items()
        for suggestion in reference_suggestions(counts)
    ]
    suggestions_df = suggest_spellings(
        create_small_df(spark, rows + [(0, None)], "g int, text string"), ["g"], "text"
    )
    assert_same_rows(suggestions_df.collect(), expected)


def test_string_columns_are_checked_independently(spark, awkward_shop):
    tables = shops.generate_edge_case_tables()
    expected = [
        (table, column, *suggestion)
        for table in FEATURE_SOURCES
        for index, (column, data_type) in enumerate(TABLES[table].items())
        if data_type == "string"
        for suggestion in reference_suggestions(
            Counter(row[index] for row in tables[table] if row[index] is not None)
        )
    ]
    assert_same_rows(find_misspelt_categories(spark, awkward_shop).collect(), expected)
