"""Readers for the shop's Parquet tables, each a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schema import TABLES, to_ddl
from lapsewatch.sources.storage import ResultFolder

MAX_BYTES_PER_BATCH = 256 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def open_result_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ResultFolder:
    """Open the batch result folder, raising ``ValueError`` if it was built from different input files."""
    return ResultFolder(spark, out_dir).filled_from(
        *(f"{data_dir}/{name}.parquet" for name in TABLES)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once and splits a backlog into micro-batches."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # Newly delivered files may have old modification times and must not be skipped.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a folder or a glob; the braces make even a single file path a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
