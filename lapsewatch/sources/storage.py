"""Intermediate tables and results on shared storage.

Intermediate tables are written to new folders under ``spark.checkpoint.dir``, so they survive
executor loss. Results are written to a staging path and committed by an atomic rename, so any
result that exists is complete. Results are never overwritten or deleted.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.session import run_concurrently, temporary_defaults

log = logging.getLogger(__name__)

type Content = DataFrame | Callable[[], DataFrame]

# Paths of the tables written within each active ``cleanup_intermediates`` block.
_cleanup_scopes: list[list[str]] = []

# Scratch folders, keyed by (application ID, root path).
_scratch_folders: dict[tuple[str, str], str] = {}

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Vectored reads use a thread pool in which each thread retains an off-heap buffer the size of its largest read.
_NON_VECTORED_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit.

    The folder is created under ``spark.checkpoint.dir``, falling back to the session's warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if urlparse(root).scheme == "file" and not re.fullmatch(
            r"local(\[.*])?", sc.master
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
    new_folder = f"{root.rstrip('/')}/lapsewatch-{uuid.uuid4().hex}"
    folder = _scratch_folders.setdefault((sc.applicationId, root), new_folder)
    if folder == new_folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return f"{folder}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Later scans benefit from column pruning and from partition pruning on ``partition_by``.
    """
    path = scratch_path(df.sparkSession)
    with temporary_defaults(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.select("*").write.parquet(path, partitionBy=list(partition_by) or None)
    if _cleanup_scopes:
        _cleanup_scopes[-1].append(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_NON_VECTORED_READ_OPTIONS)
        .parquet(path)
    )


@contextmanager
def cleanup_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote from any thread during the block.

    Lazy DataFrames may still depend on those tables, so write or collect results inside the block.
    """
    _cleanup_scopes.append([])
    try:
        yield
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, _cleanup_scopes.pop()):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's weights."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class ResultFolder:
    """A folder of named results, each written exactly once.

    Existing results are reused, so rerunning an interrupted job on the same folder resumes it.
    New inputs require a new folder. If no path is given, one is created in the scratch folder.
    The file system must support atomic folder renames, as Spark's streaming checkpoints assume.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_path(spark)
        self._is_scratch = not path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def filled_from(self, *inputs: DataFrame | str) -> "ResultFolder":
        """Record a fingerprint of the input files (path, size, modification time) and return this folder.

        Raises ``ValueError`` if the folder's results were built from different input files.
        """
        if self._is_scratch:
            return self
        paths = {path for source in inputs for path in self._paths_of(source)}
        files = sorted(file for path in paths for file in self._describe_files(path))
        digest = hashlib.sha256(repr(files).encode()).hexdigest()
        manifests = self.folder("_inputs")
        if manifests.names() not in ([], [digest]):
            raise ValueError(
                f"{self.path} holds results of other input files; name a new folder."
            )
        manifests.table(
            digest,
            lambda: create_small_df(
                self.spark, files, "path string, bytes bigint, modified bigint"
            ),
        )
        return self

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def folder(self, name: str) -> "ResultFolder":
        return ResultFolder(self.spark, self.path_of(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path_of(name)))

    def holds(self, df: DataFrame) -> bool:
        """Return whether the DataFrame has input files and all of them are under this folder."""
        root = (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().getRawPath()
        )
        paths = [urlparse(file).path for file in df.inputFiles()]
        return bool(paths) and all(path.startswith(f"{root}/") for path in paths)

    def names(self) -> list[str]:
        """Return the sorted names of the committed results."""
        statuses = (
            self._files.listStatus(self._hadoop_path(self.path)) if self.has("") else []
        )
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read the union of the named tables, or return an empty DataFrame if ``names`` is empty."""
        if not names:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.path_of, names))

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` on a staging path and commit it, unless the result exists. Return the final path."""
        target_path = self.path_of(name)
        if self.has(name):
            log.info("Keeping %s from an earlier run", target_path)
            return target_path
        staging_path = self.path_of(f"_staging/{uuid.uuid4().hex}")
        write(staging_path)
        if self.has(name) or not self._files.rename(
            self._hadoop_path(staging_path), self._hadoop_path(target_path)
        ):
            raise OSError(
                f"Could not move {staging_path} to {target_path}; is another run writing there?"
            )
        log.info("Wrote %s", target_path)
        return target_path

    def table(self, name: str, content: Content) -> DataFrame:
        """Write a table and read it back. ``content`` is evaluated and written only if the table is missing."""
        reader = self.spark.read

        def write(path: str) -> None:
            df = content if isinstance(content, DataFrame) else content()
            df.write.parquet(path)
            # Reuse the known schema to avoid a schema inference job.
            reader.schema(df.schema)

        return reader.parquet(self.publish(name, write))

    def tables(self, contents: Mapping[str, Content]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        stored_dfs = run_concurrently(
            self.spark, [partial(self.table, *entry) for entry in contents.items()]
        )
        return dict(zip(contents, stored_dfs))

    @staticmethod
    def _paths_of(source: DataFrame | str) -> list[str]:
        return (
            list(map(unquote, source.inputFiles()))
            if isinstance(source, DataFrame)
            else [str(source)]
        )

    def _describe_files(self, path: str) -> Iterator[tuple[str, int, int]]:
        hadoop_path = self._hadoop_path(path)
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        statuses = fs.listFiles(hadoop_path, True) if fs.exists(hadoop_path) else None
        while statuses and statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()
