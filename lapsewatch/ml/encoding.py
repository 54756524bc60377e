"""Fitted feature encoding from raw customer columns to numeric model inputs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode_outer,
)

from lapsewatch.functions.sql import (
    column,
    nested_literal,
    finite_or_null,
    quote_identifier,
)
from lapsewatch.ml.preprocessing import (
    UNSCALED,
    CategoryLevels,
    Scaling,
    learn_levels,
    learn_scalings,
)
from lapsewatch.operators.columns import with_pushdown_barrier
from lapsewatch.operators.reshape import join_group_stats
from lapsewatch.schema import CATEGORICAL_COLUMNS, NUMERIC_INPUTS
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import create_small_df

# Categorical columns with more levels than this use a lookup join instead of an array literal search.
LITERAL_LEVELS = 64


class InputColumns(NamedTuple):
    """A model's raw input columns: categorical (one-hot encoded), numeric (scaled) and passthrough (unscaled)."""

    categorical: Sequence[str] = CATEGORICAL_COLUMNS
    numeric: Sequence[str] = NUMERIC_INPUTS
    passthrough: Sequence[str] = ()


class DesignMatrix(NamedTuple):
    """Encoded rows with the highest-cardinality categorical column stored sparsely.

    ``levels`` holds that column's active indicator index, or -1 if none is set. ``x`` holds all other features.
    """

    levels: np.ndarray
    x: np.ndarray


@dataclass(frozen=True)
class Encoding:
    """One-hot indicators named ``column=value``, followed by scaled numeric features under their column names.

    Null categories are imputed with the mode. Unseen categories are encoded as all zeros.
    """

    levels: dict[str, CategoryLevels]
    scalings: dict[str, Scaling]

    @property
    def columns(self) -> list[str]:
        return [*self.levels, *self.scalings]

    @property
    def inputs(self) -> list[tuple[str, str | None]]:
        """The source column and category value of each feature; the value is None for numeric features."""
        indicators = [
            (name, value)
            for name, levels in self.levels.items()
            for value in levels.kept
        ]
        return indicators + [(name, None) for name in self.scalings]

    @property
    def names(self) -> list[str]:
        return [
            name if value is None else f"{name}={value}" for name, value in self.inputs
        ]

    @property
    def widest(self) -> str | None:
        """The name of the highest-cardinality categorical column."""
        return max(
            self.levels, key=lambda name: len(self.levels[name].kept), default=None
        )

    @property
    def in_widest(self) -> np.ndarray:
        """Boolean mask of the features that encode the highest-cardinality categorical column."""
        sparse_column = self.widest
        return np.array([name == sparse_column for name, _ in self.inputs], bool)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``_codes``: the feature index of each categorical column's active indicator, or -1."""
        codes, offset, indexed_df = [], 0, df
        for column_index, (name, (mode, categories)) in enumerate(self.levels.items()):
            value = coalesce(column(name), lit(mode))
            if len(categories) <= LITERAL_LEVELS:
                position = array_position(
                    nested_literal(list(categories), "array<string>"), value
                )
                code = nested_literal(
                    [None, *range(offset, offset + len(categories))], "array<int>"
                )[position]
            else:
                lookup_df = create_small_df(
                    df.sparkSession,
                    enumerate(categories, offset),
                    f"_code{column_index} int, level_ string",
                )
                indexed_df = join_group_stats(
                    indexed_df.withColumn("level_", value),
                    lookup_df,
                    ["level_"],
                    "left",
                )
                code = col(f"_code{column_index}")
            codes.append(coalesce(code, lit(-1)))
            offset += len(categories)
        return indexed_df.select(
            *map(quote_identifier, df.columns),
            array(*codes).cast("array<int>").alias("_codes"),
        )

    def input(self, index: int) -> Column:
        """Return the column expression for the feature at ``index``."""
        name, value = self.inputs[index]
        if value is None:
            return expr(self.scalings[name].sql(name))
        return (coalesce(column(name), lit(self.levels[name].fill)) == value).cast(
            "double"
        )

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the feature vector as an array column; missing numeric values become null elements."""
        vector_sql = f"transform(sequence(0, {len(self.inputs) - 1}), input_no -> {self._input_value()}) AS {quote_identifier(output_col)}"
        return with_pushdown_barrier(
            self._sparse(df), ["_codes", "_numbers"]
        ).selectExpr(*map(quote_identifier, df.columns), vector_sql)

    def means(self, df: DataFrame) -> list[float]:
        """Return the mean of each feature, or 0 for a feature with no values."""
        sparse_df = self._sparse(df)
        numeric_indices = range(len(self.scalings))
        stats_df = sparse_df.selectExpr(
            "count(*)",
            *(f"coalesce(avg(_numbers[{index}]), 0D)" for index in numeric_indices),
        )
        counts_df = (
            sparse_df.select(explode("_codes").alias("code")).groupBy("code").count()
        )
        (row_count, *means), counts = run_concurrently(
            df.sparkSession,
            [stats_df.first, counts_df.collect if self.levels else list],
        )
        frequencies = {code: count / row_count for code, count in counts}
        return [
            frequencies.get(code, 0.0)
            for code in range(len(self.inputs) - len(numeric_indices))
        ] + means

    def _sparse(self, df: DataFrame) -> DataFrame:
        """Add ``_codes`` and the scaled ``_numbers``, a sparse representation whose size is independent of cardinality."""
        scaled_sql = ", ".join(
            scaling.sql(name) for name, scaling in self.scalings.items()
        )
        return self.with_codes(df).withColumn(
            "_numbers", expr(f"CAST(array({scaled_sql}) AS array<double>)")
        )

    def _input_value(self) -> str:
        """Return the SQL expression that reads feature ``input_no`` from :meth:`_sparse` rows."""
        num_indicators = len(self.inputs) - len(self.scalings)
        return f"IF(input_no < {num_indicators}, DOUBLE(array_contains(_codes, input_no)), _numbers[input_no - {num_indicators}])"

    def is_complete(self) -> Column:
        """Return a predicate that is true for rows with no missing numeric features."""
        return expr(
            " AND ".join(
                [
                    "true",
                    *(f"{finite_or_null(name)} IS NOT NULL" for name in self.scalings),
                ]
            )
        )

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch as a dense feature matrix on an executor; missing numeric values are non-finite."""
        encoded = np.zeros((batch.num_rows, len(self.inputs)), order="F")
        offset = 0
        for name, (_, categories) in self.levels.items():
            codes = self.level_numbers(batch, name)
            row_indices = np.flatnonzero(codes >= 0)
            encoded[row_indices, offset + codes[row_indices]] = 1
            offset += len(categories)
        for index, (name, (center, scale)) in enumerate(self.scalings.items(), offset):
            values = (
                batch[name].to_numpy(zero_copy_only=False).astype(float, copy=False)
            )
            encoded[:, index] = np.nan if center is None else (values - center) / scale
        return encoded

    def design(self, batch: pa.RecordBatch) -> DesignMatrix:
        """Encode a batch like :meth:`matrix`, but store the highest-cardinality categorical column as indices."""
        sparse_column = self.widest
        dense_encoding = Encoding(
            {
                name: levels
                for name, levels in self.levels.items()
                if name != sparse_column
            },
            self.scalings,
        )
        return DesignMatrix(
            self.level_numbers(batch, sparse_column), dense_encoding.matrix(batch)
        )

    def level_numbers(self, batch: pa.RecordBatch, name: str | None) -> np.ndarray:
        """Return each row's active indicator index within a categorical column, or -1 if none is set."""
        if name is None:
            return np.full(batch.num_rows, -1)
        values, (mode, categories) = batch[name], self.levels[name]
        indices = pc.index_in(
            values.fill_null(pa.scalar(mode, values.type)),
            pa.array(categories, values.type),
        )
        return indices.fill_null(-1).to_numpy()

    def to_long(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the features in long format as ``(*id_cols, input_no, input_name, input_value)``, including zeros."""
        exploded_names = posexplode_outer(
            nested_literal(self.names, "array<string>")
        ).alias("input_no", "input_name")
        long_df = self._sparse(df).select(
            *map(quote_identifier, id_cols), "_codes", "_numbers", exploded_names
        )
        return long_df.selectExpr(
            *map(quote_identifier, id_cols),
            "input_no",
            "input_name",
            f"{self._input_value()} AS input_value",
        )


def learn_encoding(
    df: DataFrame, inputs: InputColumns = InputColumns(), scaler: str = "minmax"
) -> Encoding:
    """Fit an encoding on all rows of a DataFrame."""
    return learn_encodings(df, inputs, [scaler], [None])[scaler, None]


def learn_encodings(
    df: DataFrame,
    inputs: InputColumns,
    scalers: Collection[str],
    held_out_folds: Sequence[int | None],
) -> dict[tuple[str, int | None], Encoding]:
    """Fit one encoding per scaler and held-out fold, excluding that fold's rows."""
    subsets = [
        "true" if fold is None else f"NOT fold <=> {fold}" for fold in held_out_folds
    ]
    levels, scalings = run_concurrently(
        df.sparkSession,
        [
            partial(learn_levels, df, inputs.categorical, subsets),
            partial(learn_scalings, df, inputs.numeric, scalers, subsets),
        ],
    )
    unscaled = dict.fromkeys(inputs.passthrough, UNSCALED)
    return {
        (scaler, fold): Encoding(levels[subset], scalings[scaler][subset] | unscaled)
        for scaler in scalers
        for subset, fold in enumerate(held_out_folds)
    }
