import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import jaccard_join, voronoi
from lapsewatch.llm.prefixes import shared_prefixes
from lapsewatch.llm.shingles import count_unshared_shingles, shingle_sets
from lapsewatch.operators.reshape import union_rows
from lapsewatch.sources.storage import materialize
from tests.llm import corpora


def shingle_set(text, width):
    words = corpora.words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def generate_near_duplicates(rng, n_clusters, cluster_size, length=80):
    """Generate near-duplicate clusters, growing each by randomly editing one of its earlier texts."""
    texts = []
    for _ in range(n_clusters):
        cluster = [corpora.prose(rng, length)]
        while len(cluster) < cluster_size:
            cluster.append(
                corpora.apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 2))
            )
        texts += cluster
    return texts


def create_single_region_df(spark, texts):
    sizes, hashes = shingle_sets(pa.array(texts), 4)
    rows = [
        (doc_id, 1, len(shingles), shingles.tolist(), 0, 0)
        for doc_id, shingles in enumerate(np.split(hashes, sizes.cumsum()[:-1]))
    ]
    schema = "doc_id long, copies long, size long, shingles array<long>, region long, visits long"
    return materialize(corpora.frame(spark, rows, schema))


@pytest.mark.parametrize(("count", "members"), [(1, 300), (12, 25), (150, 2)])
def test_link_region_finds_each_edge_exactly_once(monkeypatch, count, members):
    monkeypatch.setattr(voronoi, "LEAF_SETS", 16)
    monkeypatch.setattr(voronoi, "_BLOCK_CELLS", 2000)
    texts = generate_near_duplicates(random.Random(count), count, members)
    sets = voronoi.Sets(*shingle_sets(pa.array(texts), 4))
    ones = np.ones(len(texts), np.int64)
    expected = corpora.brute_force_components(
        dict(enumerate(shingle_set(text, 4) for text in texts)), 85
    )
    assert list(
        zip(*voronoi.link_region(sets, 0 * ones, ones, Fraction(85, 100)))
    ) == list(expected.values())


def test_pivot_and_tile_partitioning_bounds_region_size_and_preserves_edges(spark):
    rng = random.Random(0)
    base = corpora.prose(rng, 80)
    texts = generate_near_duplicates(rng, 5, 30) + [
        corpora.apply_random_edits(rng, base, 1) for _ in range(90)
    ]
    regions_df, core_dfs = jaccard_join.partition_regions(
        create_single_region_df(spark, texts), Fraction(4, 5), 8_000
    )
    regions_pdf = regions_df.toPandas()
    degrees = np.zeros(len(texts), int)
    for row in union_rows(core_dfs).collect():
        degrees[row.doc_id] += row.partners
    for _, region in regions_pdf.groupby("region"):
        assert (region["size"] + jaccard_join.SET_OVERHEAD).sum() < 12_000
        sets = voronoi.Sets(
            region["size"].to_numpy(), np.concatenate(region.shingles.tolist())
        )
        visits, copies = region[["visits", "copies"]].to_numpy().T
        degrees[region.doc_id] += voronoi.link_region(
            sets, visits, copies, Fraction(4, 5)
        )[1]
    expected = corpora.brute_force_components(
        dict(enumerate(shingle_set(text, 4) for text in texts)), 80
    )
    assert degrees.tolist() == [degree for _, degree in expected.values()]
    # Tiling alone would replicate every set 13 times.
    assert len(regions_pdf) < 8 * len(texts)


@pytest.mark.parametrize(("length", "count_links"), [(200, True), (120, False)])
def test_dense_near_duplicate_cluster_is_connected_without_tiling(
    spark, length, count_links
):
    rng = random.Random(5)
    base = corpora.prose(rng, length)
    cluster_df = create_single_region_df(
        spark, [corpora.apply_random_edits(rng, base, 2) for _ in range(600)]
    )
    regions_df, core_dfs = jaccard_join.partition_regions(
        cluster_df, Fraction(4, 5), 8_000, count_links
    )
    cores_pdf = union_rows(core_dfs).toPandas()
    assert (
        regions_df.isEmpty()
        and sorted(cores_pdf.doc_id) == list(range(600))
        and set(cores_pdf.root) == {0}
    )
    assert not count_links or set(cores_pdf.partners) == {599}


@pytest.mark.parametrize("mutual", [True, False])
@pytest.mark.parametrize("seed", range(5))
def test_core_is_connected_and_mutual_core_is_a_clique(seed, mutual):
    rng = random.Random(seed)
    base = corpora.prose(rng, 150)
    texts = [
        corpora.apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(80)
    ] + generate_near_duplicates(rng, 4, 10)
    sets = voronoi.Sets(*shingle_sets(pa.array(texts), 4))
    core_ids = np.flatnonzero(
        voronoi.core_mask(sets, sets.take(np.arange(0, 120, 8)), Fraction(4, 5), mutual)
    )
    components = corpora.brute_force_components(
        {doc_id: shingle_set(texts[doc_id], 4) for doc_id in core_ids}, 80
    ).values()
    base_set = shingle_set(base, 4)
    doc_sets = [shingle_set(text, 4) for text in texts]
    near_base_ids = {
        doc_id
        for doc_id, doc_set in enumerate(doc_sets)
        if 10 * len(doc_set & base_set) >= 9 * len(doc_set | base_set)
    }
    assert (
        set(core_ids) == near_base_ids
        if mutual
        else near_base_ids < set(core_ids) < set(range(80))
    )
    assert {root for root, _ in components} == {core_ids[0]}
    assert ({degree for _, degree in components} == {len(core_ids) - 1}) == mutual


def test_dense_cluster_with_outliers_has_exact_components_without_counting_links(spark):
    rng = random.Random(6)
    base = corpora.prose(rng, 150)
    texts = [
        corpora.apply_random_edits(rng, base, rng.choice([1, 1, 2, 3, 4, 5]))
        for _ in range(150)
    ]
    components_df = jaccard_join.similarity_classes(
        corpora.create_documents_df(spark, texts), 4, 0.8, 12_000, count_links=False
    )
    expected = corpora.brute_force_components(
        dict(enumerate(shingle_set(text, 4) for text in texts)), 80
    )
    assert dict(components_df.drop("n_shingles").collect()) == {
        doc_id: root for doc_id, (root, _) in expected.items()
    }


def test_indexes_template_but_not_pages_that_extend_it(spark):
    rows = [
        (doc_id, [*range(90), *range(100 * doc_id, 100 * doc_id + 10 * bool(doc_id))])
        for doc_id in range(50)
    ]
    sets_df = corpora.frame(spark, rows, "doc_id long, shingles array<long>")
    prefix_pdf = shared_prefixes(sets_df, "shingles", Fraction(85, 100)).toPandas()
    assert set(prefix_pdf[prefix_pdf.indexed].doc_id) == {0}
    assert set(
        prefix_pdf[
            prefix_pdf.element.isin(prefix_pdf[prefix_pdf.indexed].element)
        ].doc_id
    ) == set(range(50))


def test_components_and_degrees_match_brute_force(spark, many_partitions):
    rng = random.Random(3)
    words = [f"w{index}" for index in range(24)]
    threshold_pair = [" ".join(words[:length]) for length in (20, 23)]
    boilerplate = corpora.prose(rng, 60)
    texts = [
        *generate_near_duplicates(rng, 1, 40),
        *generate_near_duplicates(rng, 10, 3),
        *threshold_pair,
        *(f"{boilerplate} {corpora.prose(rng, length)}" for length in range(20)),
        *(
            "ONE",
            "one two",
            "One\ttwo ",
            "one two three",
            "É",
            "é",
            corpora.LONG_TEXT[:-100_000],
        ),
    ]
    rows = [
        *corpora.EDGE_CASE_ROWS,
        *((100 + index, text, "aa", "web") for index, text in enumerate(texts)),
    ]
    sets = {
        doc_id: shingle_set(text, 4) for doc_id, text, *_ in rows if doc_id is not None
    }
    docs = corpora.with_conflicting_columns(
        corpora.frame(spark, [*rows, (100, corpora.prose(rng, 60), "aa", "web")])
    )
    actual = jaccard_join.similarity_classes(docs, width=4, threshold=0.85).collect()
    assert sorted(actual) == sorted(
        (doc_id, len(sets[doc_id]), *root_and_degree)
        for doc_id, root_and_degree in corpora.brute_force_components(sets, 85).items()
    )


def test_unshared_shingle_counts_rule_out_matches_for_unrelated_documents(spark):
    rng = random.Random(4)
    docs = corpora.create_documents_df(
        spark, [corpora.prose(rng, 203) for _ in range(50)]
    )
    assert {
        row.private
        for row in count_unshared_shingles(docs, 4, Fraction(85, 100), 10_000).collect()
    } <= {49, 50, 51}


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard_join.drop_near_duplicates(no_docs).collect() == []


def test_rejects_zero_threshold(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.similarity_classes(no_docs, threshold=0)
