"""Shuffle one value per word of a corpus without the overhead of one Spark row per word.

A parcel is a ``(key, data)`` row whose payload is a few compressed integer arrays of equal length.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.text import factorize, run_starts, splitmix64
from lapsewatch.operators.reshape import union_rows

PARCEL_SCHEMA = "key bigint, data binary"

_HEADER_FORMAT = "<HI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_END_OF_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays, compressing each byte plane separately so that small values stay compact.

    Negative values are assumed to be incompressible hashes: they get a 0 placeholder and are appended raw.
    """
    matrix = np.array(arrays, "<i8")
    shifted = np.maximum(matrix, -1).view("<u8") + 1
    widths = [(int(row.max(initial=0)).bit_length() + 7) // 8 for row in shifted]
    chunks = [struct.pack(_HEADER_FORMAT, *matrix.shape), bytes(widths)]
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(widths) * matrix.shape[1])
    for row, width in zip(shifted, widths):
        for plane in range(width):
            chunks += [
                compressor.compress(row.view(np.uint8)[plane::8].copy()),
                compressor.flush(_END_OF_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush(), matrix[matrix < 0].tobytes()])


def unpack(data: bytes) -> np.ndarray:
    """Deserialize the output of :func:`pack` into a matrix with one row per array."""
    (n_rows, n_cols), decompressor = (
        struct.unpack_from(_HEADER_FORMAT, data),
        zstandard.ZstdDecompressor().decompressobj(),
    )
    widths = data[_HEADER_BYTES:][:n_rows]
    matrix = np.zeros((n_rows, n_cols), "<i8")
    planes = iter(
        np.frombuffer(
            decompressor.decompress(data[_HEADER_BYTES + n_rows :]), np.uint8
        ).reshape(sum(widths), n_cols)
    )
    for row, width in zip(matrix, widths):
        for plane in range(width):
            row.view(np.uint8)[plane::8] = next(planes)
    matrix -= 1
    matrix[matrix < 0] = np.frombuffer(decompressor.unused_data, "<i8")
    return matrix


def to_parcels(keys: np.ndarray, *arrays: np.ndarray, name: str = "data") -> dict:
    """Pack each run of equal keys into one parcel, returning the columns ``key`` and ``name``."""
    starts = run_starts(keys)
    data = [
        pack(*(array[start:stop] for array in arrays))
        for start, stop in pairwise([*starts, len(keys)])
    ]
    return {
        "key": pa.array(keys[starts], pa.int64()),
        name: pa.array(data, pa.binary()),
    }


def to_shards(n_shards: int, ids: np.ndarray, *values: np.ndarray) -> dict:
    """Hash-partition ids and their values into parcels keyed by shard, for downstream aggregation."""
    keys = (splitmix64(ids.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(keys, kind="stable")
    return to_parcels(keys[order], *(array[order] for array in (ids, *values)))


def select_parcels(df: DataFrame, name: str) -> DataFrame:
    """Select the non-null parcels in column ``name`` of a DataFrame with several payload columns."""
    return df.select("key", col(name).alias("data")).where("data IS NOT NULL")


def concat_matrices(matrices: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    """Concatenate zero or more matrices horizontally."""
    return np.concatenate([np.zeros((n_rows, 0), np.int64), *matrices], axis=1)


def batch_matrices(
    matrices: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive matrices into batches of at least ``batch_size`` columns; the last may be smaller."""
    buffer, n_cols = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_cols += matrix.shape[-1]
        if n_cols >= batch_size:
            batch = np.concatenate(buffer, axis=-1)
            buffer = []
            n_cols = 0
            yield batch
    if n_cols:
        yield np.concatenate(buffer, axis=-1)


def sum_by_key(
    matrices: Iterable[np.ndarray], n_keys: int, n_rows: int, batch_size: int
) -> np.ndarray:
    """Group columns by the first ``n_keys`` rows and sum the other rows. The result is sorted by key."""
    acc = concat_matrices([], n_rows)
    for batch in batch_matrices(matrices, batch_size):
        acc = concat_matrices([acc, batch], n_rows)
        composite_key = 0
        for uniques, indices in map(factorize, acc[:n_keys]):
            composite_key = composite_key * len(uniques) + indices
        order = np.argsort(composite_key)
        group_starts = run_starts(composite_key[order])
        acc = np.vstack(
            [
                acc[:n_keys, order[group_starts]],
                np.add.reduceat(acc[n_keys:, order], group_starts, axis=1),
            ]
        )
    return acc


def map_parcels(
    dfs: Sequence[DataFrame], func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Cogroup parcel DataFrames by key and apply ``func``, which yields dicts of columns; omitted ones are null.

    ``func`` receives the key and one iterator of unpacked parcels per DataFrame. The iterators must be
    consumed fully and in order: groups are streamed, so they do not have to fit in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    n_inputs = len(dfs)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch["key"].to_pylist(), batch["place"].to_pylist(), batch["data"])
            for batch in batches
        )
        for key, rows in groupby(
            (row for batch in columns for row in zip(*batch)), itemgetter(0)
        ):
            for output in func(key, *_split_by_frame(rows, n_inputs)):
                nulls = pa.nulls(len(next(iter(output.values()))))
                yield pa.record_batch(
                    [output.get(name, nulls) for name in arrow_schema.names],
                    arrow_schema,
                )

    tagged_df = union_rows(
        df.select("key", "data", lit(input_idx).alias("place"))
        for input_idx, df in enumerate(dfs)
    )
    return (
        tagged_df.repartition("key")
        .sortWithinPartitions("key", "place")
        .mapInArrow(process_partition, schema)
    )


def _split_by_frame(
    rows: Iterator[tuple[int, int, pa.Scalar]], n_inputs: int
) -> list[Iterator[np.ndarray]]:
    _, current_idx, data = next(rows)

    def iter_parcels(input_idx: int) -> Iterator[np.ndarray]:
        nonlocal current_idx, data
        while current_idx == input_idx:
            yield unpack(data.as_py())
            _, current_idx, data = next(rows, (None, None, None))

    return [iter_parcels(input_idx) for input_idx in range(n_inputs)]
