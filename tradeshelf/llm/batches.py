"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tradeshelf.llm.arrays import find_segment_bounds

# Arrays derived from this much text fit in a CPU core's cache, and their memory is reused across slices.
SLICE_BYTES = 2**19
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 * 2**20

Columns = Mapping[str, object]
T = TypeVar("T")


def add_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    added_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``func`` to slices of ``input_cols``.

    Existing columns pass through unchanged, unless an added column of the same name replaces them.
    """
    added_schema = StructType.fromDDL(added_ddl)
    col_names = [name.lower() for name in df.columns]
    input_indices = [col_names.index(name.lower()) for name in input_cols]
    passthrough_fields = {
        f"_{i}": field
        for i, field in enumerate(df.schema)
        if col_names[i] not in added_schema.names
    }
    passthrough_cols = list(passthrough_fields)

    def append_columns(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            **{name: batch[name] for name in passthrough_cols},
            **func(*(batch[i] for i in input_indices)),
        }

    schema = StructType(
        [
            *(
                StructField(name, field.dataType)
                for name, field in passthrough_fields.items()
            ),
            *added_schema,
        ]
    )
    positional_df = df.toDF(*(f"_{i}" for i in range(len(col_names))))
    return map_slices(positional_df, append_columns, schema).toDF(
        *(field.name for field in passthrough_fields.values()), *added_schema.names
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each batch slice. A slice holds about ``SLICE_BYTES`` of text, or more for an oversized row."""
    return map_partitions(
        df,
        lambda batches: (
            out for batch in slice_batches(batches) for out in func(batch)
        ),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Input and output are streams of dicts, buffered one slice at a time."""
    output_schema = StructType.fromDDL(schema)
    col_names = output_schema.names
    var_length_cols = [
        field.name
        for field in output_schema
        if field.dataType.typeName() in ("string", "binary")
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for row in func(
            row for batch in slice_batches(batches) for row in batch.to_pylist()
        ):
            buffer.append(row)
            buffer_size += 8 * len(col_names) + sum(
                len(row[name] or "") for name in var_length_cols
            )
            if buffer_size >= SLICE_BYTES:
                yield {name: [row[name] for row in buffer] for name in col_names}
                buffer, buffer_size = [], 0
        yield {name: [row[name] for row in buffer] for name in col_names}

    return map_partitions(df, process_partition, output_schema)


def map_groups(
    df: DataFrame,
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups, keyed by the first ``order`` column.

    The key must be a non-null integer, and the caller must bound the group size. Many small groups are batched
    into one call, which is much cheaper than one call per group.
    """
    group_key = order[0]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_batches = []
        for batch in batches:
            last_group_start = find_segment_bounds(batch[group_key].to_numpy())[-2]
            if last_group_start:
                yield from func(
                    pa.concat_batches([*pending_batches, batch[:last_group_start]])
                )
                pending_batches = []
            pending_batches.append(batch[last_group_start:])
        if pending_batches:
            yield from func(pa.concat_batches(pending_batches))

    return map_partitions(
        df.repartition(group_key).sortWithinPartitions(*order),
        process_partition,
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that takes non-empty batches and yields name-to-column mappings.

    Sets a byte limit on Arrow batches unless the session has one, as row count is a poor proxy for document size.
    """
    conf = df.sparkSession.conf
    if conf.get(TRANSFER_SETTING, None) is None:
        conf.set(TRANSFER_SETTING, TRANSFER_BYTES)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    arrow_schema = to_arrow_schema(output_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )
        # Python workers are reused and would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size using cloudpickle, so this package's classes are pickled by value."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in their string and binary columns."""
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_segment_bounds(np.cumsum(row_sizes) // SLICE_BYTES)
        ):
            yield batch[start:end]


def pack_records(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Group fixed-width records by key and return the distinct keys with one compressed block for each.

    Shuffling blocks avoids Spark's per-row overhead for tiny records. Bytes are transposed to improve compression.
    """
    order = np.argsort(keys, kind="stable")
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    bounds = find_segment_bounds(keys[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    return keys[order[bounds[:-1]]], [
        compress(record_bytes[start:end].T.tobytes()) for start, end in pairwise(bounds)
    ]


def unpack_records(
    blocks: Iterable[bytes], dtype: np.dtype
) -> tuple[np.ndarray, list[int]]:
    """Decompress blocks from ``pack_records`` and return their records and the record count of each block."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(block), np.uint8).reshape(dtype.itemsize, -1)
        for block in blocks
    ]
    return np.frombuffer(b"".join(part.T.tobytes() for part in byte_planes), dtype), [
        part.shape[1] for part in byte_planes
    ]


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
