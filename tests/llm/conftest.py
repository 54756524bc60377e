import pytest

from tests.llm import corpora


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="package")
def odd_docs(spark):
    return corpora.with_conflicting_columns(
        corpora.frame(spark, corpora.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="package")
def no_docs(spark):
    return corpora.frame(spark, [])
