import random

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm import corpora


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Run the pipeline on a corpus with bad records for each filter, and return the input and output directories."""
    rng = random.Random(0)
    root = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            doc_id,
            corpora.prose(rng, 120, lang),
            lang,
            rng.choice(["a", "b", "c", "c", "c", "c"]),
        )
        for doc_id, lang in zip(range(100, 300), ["aa", "bb"] * 100)
    ]
    # Deliberately corrupted synthetic texts.
    rows += [
        (301, corpora.prose(rng, 120).replace(" ", "$$$ "), "aa", "c"),
        (302, " ".join(str(rng.randrange(10**5, 10**6)) for _ in range(60)), "aa", "c"),
        (
            303,
            corpora.prose(rng, 66, "aa") + " " + corpora.prose(rng, 54, "bb"),
            None,
            "c",
        ),
        (304, rows[0][1], "aa", "b"),
        (305, corpora.apply_random_edits(rng, rows[2][1], 1), "aa", "b"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.frame(spark, rows + corpora.EDGE_CASE_ROWS)
    )
    docs.write.parquet(str(root / "documents.parquet"))
    corpus_pipeline.run(spark, str(root), str(root / "out"))
    return root, root / "out"


@pytest.fixture(scope="module")
def tables(folders):
    outputs = {
        name: pd.read_parquet(folders[1] / name, dtype_backend="pyarrow")
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "documents": pd.read_parquet(
            folders[0] / "documents.parquet", dtype_backend="pyarrow"
        )
    } | outputs


def test_each_filter_drops_exactly_the_expected_bad_records(tables):
    input_ids, quality_ids, language_ids, deduplicated_ids = (
        set(table.doc_id.dropna()) for table in list(tables.values())[:4]
    )
    assert input_ids - quality_ids == {1, 2, 3, 4, 5, 6, 9, 301}
    assert quality_ids - language_ids == {302, 303}
    assert language_ids - deduplicated_ids == {7, 304, 305}


def test_intermediate_stages_return_unmodified_input_rows(tables):
    for table in list(tables.values())[1:-1]:
        assert list(table.columns) == list(tables["documents"].columns)
        assert len(table.merge(tables["documents"].drop_duplicates())) == len(table)


def test_source_mix_upsamples_documents_and_is_fully_tokenized(tables):
    deduplicated, mixed, encoded = (
        tables[name] for name in ("near_duplicates", "source_mix", "token_ids")
    )
    assert set(mixed.doc_id) <= set(deduplicated.doc_id.dropna()) and set(
        mixed.doc_id.value_counts()
    ) == {1, 2}
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id) and encoded.round_trips.all()
    assert encoded.n_tokens.tolist() == encoded.ids.list.len().tolist()


def test_rerun_skips_completed_stages(spark, folders, tables, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, *map(str, folders)).count() == len(
        tables["token_ids"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, no_docs, name, stage):
    assert stage(spark, no_docs, "").collect() == []
