"""Read large delimited tables with Spark's CSV reader. Each table is a file or folder with a single dialect."""

from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions.delimited import commonest_delimiter
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import materialize, create_small_df

STATUS_SCHEMA = "table_name string, loaded boolean, delimiter string, n_columns int, n_rows bigint, error string"


def detect_delimiter(spark: SparkSession, path: str) -> str:
    """Detect a table's delimiter from its header line."""
    delimiter_row = (
        spark.read.text(path)
        .filter(col("value") != "")
        .select(commonest_delimiter(col("value")))
        .first()
    )
    if delimiter_row is None:
        raise ValueError(f"{path} has no lines")
    return delimiter_row[0]


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read a delimited table with a header, inferring the delimiter and schema unless provided.

    A malformed record fails the scan instead of being parsed as nulls.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=delimiter or detect_delimiter(spark, path),
        header=True,
        escape='"',
        inferSchema=schema is None,
        mode="FAILFAST",
    )


def load_tables(
    spark: SparkSession, paths: Mapping[str, str]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load named tables and materialize them as Parquet. Failures are reported without blocking other tables.

    Returns the loaded tables by name and a DataFrame with one status row per requested table.
    """
    outcomes = run_concurrently(
        spark,
        [partial(_try_load_table, spark, name, path) for name, path in paths.items()],
    )
    tables = {name: df for name, (df, _) in zip(paths, outcomes) if df is not None}
    return tables, create_small_df(
        spark, [status for _, status in outcomes], STATUS_SCHEMA
    )


def _try_load_table(
    spark: SparkSession, name: str, path: str
) -> tuple[DataFrame | None, tuple]:
    try:
        delimiter = detect_delimiter(spark, path)
        df = materialize(read_delimited(spark, path, delimiter))
    except Py4JJavaError as error:
        return None, (name, False, None, None, 0, error.java_exception.getMessage())
    except (PySparkException, ValueError) as error:
        return None, (name, False, None, None, 0, str(error))
    return df, (name, True, delimiter, len(df.columns), df.count(), None)
