"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest

from lapsewatch.operators.metrics import sliced_roc_auc
from lapsewatch.operators.reshape import salted_lookup
from lapsewatch.plans import known_model, model_inputs, preparation, training
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [known_model.score_fixed_model, known_model.roc_auc_by_category]
    + [model_inputs.stratified_folds],
)
def test_execution_stays_distributed_and_in_the_jvm(spark, small_shop, plan, job):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|Broadcast|SinglePartition",
        plan(job(spark, small_shop)),
    )


def test_feature_joins_add_no_extra_shuffles(spark, small_shop, plan):
    plan_text = plan(
        preparation.build_shopper_features(
            spark, small_shop, preparation.active_profiles(spark, small_shop)
        )
    )
    # Expect one shuffle for the profiles, one for the materialized postings, and two for the raw minutes.
    assert (nodes(plan_text, "SortMergeJoin"), nodes(plan_text, "Exchange")) == (2, 4)


def test_filters_are_pushed_down_to_scans(spark, small_shop, plan):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*", plan(known_model.score_fixed_model(spark, small_shop))
        )
    )
    assert (
        "GreaterThan(promo_share,0.0)" in pushed_filters
        and "EqualTo(period,current)" in pushed_filters
    )


def test_latest_updates_apply_window_group_limit_before_shuffle(
    spark, small_shop, plan
):
    plan_text = plan(
        preparation.get_latest_updates(read_table(spark, small_shop, "profile_updates"))
    )
    assert nodes(plan_text, "WindowGroupLimit") == 2


def test_sliced_auc_shuffles_variant_scores_once(spark, plan):
    variants_df = spark.range(100).selectExpr(
        "id % 3 AS variant", "id / 100 AS risk", "id % 2 = 0 AS declined"
    )
    plan_text = plan(
        sliced_roc_auc(variants_df, "risk", "declined", ["variant"], [0.2, 0.5])
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input .*)", plan_text, re.MULTILINE
    )
    assert sum("_score" in columns for columns in exchange_inputs) == 1


def test_salted_lookup_filters_to_batch_keys_before_shuffle(spark, plan):
    batch_df = materialize(spark.range(5).selectExpr("id", "id AS update_id"))
    lookup_df = spark.range(999).selectExpr("id", "id AS x")
    plan_tree = plan(salted_lookup(batch_df, lookup_df, "id", "update_id")).partition(
        "\n\n"
    )[0]
    assert re.search(r"BroadcastHashJoin LeftSemi.*\n.*Range", plan_tree)


def test_training_leaves_nothing_cached(spark, small_shop):
    initial_rdd_count = len(spark.sparkContext._jsc.getPersistentRDDs())
    training.compare_model_families(spark, small_shop)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_count
