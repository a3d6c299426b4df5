"""Apply a function to DataFrame text columns in batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def to_utf8_bytes(column: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(column.cast("binary"), lit(b""))


def as_strings(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices, each at most ``slice_bytes`` plus the length of its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in the DDL ``schema`` to ``df``, replacing any with the same name.

    ``compute`` takes one list of bytes per input column and returns one sequence per output
    column. Batches are sliced by the byte size of the first input. No shuffle is needed, and all
    other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0], slice_bytes):
                values = compute(*[column[row_slice].to_pylist() for column in columns])
                arrays = [
                    pa.array(value, field.type) for value, field in zip(values, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    arguments = struct(
        *[to_utf8_bytes(column).alias(f"_{i}") for i, column in enumerate(inputs)]
    )
    struct_column = temp_column_name()
    # The UDF is deterministic. The flag only stops a downstream filter from re-evaluating it.
    computed = df.withColumn(struct_column, compute_udf.asNondeterministic()(arguments))
    output_columns = {name: col(struct_column)[name] for name in result_type.names}
    return computed.withColumns(output_columns).drop(struct_column)
