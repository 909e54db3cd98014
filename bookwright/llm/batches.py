"""Helpers for running vectorized functions over Arrow batches of text on executors."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookwright.llm.arrays import slice_by_weight

Columns = Sequence[pa.Array | np.ndarray | list]

# Texts are processed in slices of this many bytes to keep intermediate arrays small. Each row adds a fixed overhead
# even if its text is empty, and a text that exceeds the limit gets its own slice.
_SLICE_BYTES = 2**20
_ROW_BYTES = 256


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def with_temp_column(df: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add an expensive expression as a temporary column, evaluated once per row. Return the DataFrame and the name."""
    temp_col = unique_column_name(df, "record")
    # The optimizer inlines a projected expression into every filter that uses it, but does not inline generators.
    return df.withColumn(temp_col, F.explode(F.array(expr))), temp_col


def apply_text_udf(
    func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> Column:
    """Return the output of ``func(texts, *inputs)`` as a struct column. Only those input columns leave the JVM."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for output_batch in _compute_in_slices(func, batch.flatten(), arrow_schema):
                yield output_batch.to_struct_array()

    return F.arrow_udf(process_batches, return_type)(
        F.struct(*_alias_udf_arguments(inputs))
    )


def add_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the struct fields returned by `apply_text_udf` as top-level columns."""
    result_df, struct_col = with_temp_column(df, apply_text_udf(func, schema, *inputs))
    fields = result_df.schema[struct_col].dataType.names
    return result_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Flat-map ``func(texts, *inputs)`` over ``df`` in batches. The function may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_in_slices(func, batch.columns, arrow_schema)

    return df.select(*_alias_udf_arguments(inputs)).mapInArrow(process_batches, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable; Spark itself only accepts plain functions."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(process_group, schema)


class _PickleByValue:
    """Wrapper that unpickles to its value. Spark pickles classes by reference in broadcasts, unlike in functions."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _alias_udf_arguments(inputs: Sequence[Column | str]) -> list[Column]:
    columns = [
        F.col("text").cast("string"),
        *(F.col(arg) if isinstance(arg, str) else arg for arg in inputs),
    ]
    return [column.alias(f"argument_{index}") for index, column in enumerate(columns)]


def _compute_in_slices(
    func: Callable[..., Columns], inputs: list[pa.Array], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    texts, *extra_inputs = inputs
    for row_slice in slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, _SLICE_BYTES
    ):
        columns = func(
            texts[row_slice].fill_null(""),
            *(array[row_slice] for array in extra_inputs),
        )
        typed_columns = [
            (
                column.cast(data_type)
                if isinstance(column, pa.Array)
                else pa.array(column, data_type)
            )
            for column, data_type in zip(columns, arrow_schema.types, strict=True)
        ]
        yield pa.record_batch(typed_columns, schema=arrow_schema)
