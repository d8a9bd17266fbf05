"""Range-partition, sort and deduplicate rows using a compressed columnar shuffle.

A row-based shuffle takes about four times as many bytes as the same data in Parquet. Instead, each
task sorts a block of rows and sends each partition's slice as one small Parquet shuffle block (the
``parcel`` column). Duplicates are combined map-side and range bounds are whole rows, so a frequent
value cannot skew a partition.

The input is scanned three times, so it must be deterministic.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 64 << 20
# Maximum fan-out per block. Smaller slices compress poorly, so more partitions than this are
# reached through multiple shuffle stages.
MAX_PARCELS = 1024

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLE_SIZE = 500_000

RangeCount = Callable[[int], int]


def distinct_rows(
    df: DataFrame, partition_count_fn: RangeCount, **first_row_flags: int
) -> DataFrame:
    """Return the distinct rows sorted by all columns, nulls first, with a ``copies`` count.

    ``first_row_flags`` maps an output column name to a number of leading columns; the output column
    flags the first row of each group with equal values in those columns. ``partition_count_fn``
    returns the number of partitions to use for a given row count.
    """

    def add_flags(table: pa.Table, lower_bound: pa.Table) -> pa.Table:
        with_bound = _concat_tables([lower_bound, table])
        for name, n_keys in first_row_flags.items():
            is_start = _group_start_mask(with_bound, table.column_names[:n_keys])
            table = table.append_column(name, pa.array(is_start[len(lower_bound) :]))
        return table

    flag_fields = (StructField(name, BooleanType()) for name in first_row_flags)
    output_fields = [*df.schema, StructField("copies", LongType()), *flag_fields]
    return _apply_per_range(
        df, partition_count_fn, df.columns, add_flags, output_fields
    )


def distinct_values(
    df: DataFrame, partition_count_fn: RangeCount, name: str
) -> DataFrame:
    """Collect the last column's distinct non-null values into a sorted array per group.

    The other columns form the grouping key. Each group goes to one task, so its size should be
    bounded.
    """
    *keys, value_col = df.columns

    def collect_values(table: pa.Table, _: pa.Table) -> pa.Table:
        group_starts = np.flatnonzero(_group_start_mask(table, keys))
        offsets = np.append(group_starts, len(table))
        arrays = pa.ListArray.from_arrays(offsets, table[value_col].combine_chunks())
        return table.select(keys).take(group_starts).append_column(name, arrays)

    array_field = StructField(name, ArrayType(df.schema[value_col].dataType))
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return _apply_per_range(
        non_null_df,
        partition_count_fn,
        keys,
        collect_values,
        [*df.schema[:-1], array_field],
    )


def coalesce_tables(
    tables: Iterable[pa.Table | pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables until they reach ``n_bytes``. Never yields an empty block."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(pa.table(table))
        buffered_bytes += table.nbytes
        if buffered_bytes >= n_bytes:
            block = _concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        yield _concat_tables(buffer)


def _apply_per_range(
    df: DataFrame,
    partition_count_fn: RangeCount,
    keys: Sequence[str],
    transform_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_fields: list[StructField],
) -> DataFrame:
    """Apply ``transform_fn`` to each range partition's distinct rows and its lower bound."""
    columns = df.columns
    bounds = _sample_range_bounds(df, partition_count_fn, keys)
    n_partitions, spans = len(bounds) + 1, [1]
    while spans[-1] * MAX_PARCELS < n_partitions:
        spans.append(min(spans[-1] * MAX_PARCELS, ceil(n_partitions / MAX_PARCELS)))
    shuffled = df.withColumn("copies", F.lit(1).cast("bigint"))
    for span in reversed(spans):
        pack = partial(
            _pack_shuffle_blocks, bounds=bounds, span=span, is_packed=span != spans[-1]
        )
        shuffled = shuffled.mapInArrow(pack, "task int, parcel binary").repartitionById(
            n_partitions, "task"
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if packed_batches := list(filter(len, batches)):
            partition_id = packed_batches[0]["task"][0].as_py()
            table = _sum_by_keys(
                _concat_tables(_unpack_shuffle_blocks(packed_batches)), columns
            )
            yield from transform_fn(
                table, bounds[max(partition_id - 1, 0) : partition_id]
            ).to_batches(10_000)

    return shuffled.mapInArrow(reduce_partition, StructType(output_fields))


def _sample_range_bounds(
    df: DataFrame, partition_count_fn: RangeCount, keys: Sequence[str]
) -> pa.Table:
    """Choose the upper bound of every partition but the last from a bounded-size sample."""
    n_rows = max(df.count(), 1)
    n_partitions = partition_count_fn(n_rows)
    fraction = min(_SAMPLES_PER_RANGE * n_partitions, _MAX_SAMPLE_SIZE, n_rows) / n_rows
    sample = df.sample(fraction, seed=0).toArrow()
    n_partitions = min(
        max(n_partitions, int(sample.nbytes / fraction / BLOCK_BYTES)), len(sample)
    )
    bound_indices = np.arange(1, n_partitions) * len(sample) // max(n_partitions, 1)
    return _sum_by_keys(
        _sort_table(sample.select(keys), keys).take(bound_indices), keys
    )


def _pack_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], bounds: pa.Table, span: int, is_packed: bool
) -> Iterator[pa.RecordBatch]:
    """Split each block into one shuffle block per ``span`` partitions, routed to one of them."""
    for block in coalesce_tables(
        _unpack_shuffle_blocks(batches) if is_packed else batches, BLOCK_BYTES
    ):
        # Sort the bounds in with the data as sentinel rows (copies = 0) that mark the split points.
        sentinels = bounds.append_column("copies", pa.repeat(0, len(bounds)))
        is_bound = pa.array(np.repeat([0, 1], [len(block), len(bounds)]))
        combined = _concat_tables([block, sentinels]).append_column("ends", is_bound)
        deduped = _sum_by_keys(combined, block.column_names[:-1])
        end_flags = deduped["ends"].to_numpy()
        is_data = deduped["copies"].to_numpy() > 0
        partition_ids, starts = np.unique(
            (end_flags.cumsum() - end_flags)[is_data] // span * span, return_index=True
        )
        deduped = deduped.drop_columns("ends").filter(is_data)
        payloads = [
            _serialise_table(deduped[start:end])
            for start, end in pairwise([*starts, len(deduped)])
        ]
        partition_ids += TaskContext.get().partitionId() % span
        yield pa.record_batch(
            {"task": partition_ids.astype(np.int32), "parcel": payloads}
        )


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", compression_level=3, **write_options
    )
    return sink.getvalue().to_pybytes()


def _unpack_shuffle_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
                use_threads=False
            )


def _concat_tables(tables: Iterable[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables, promote_options="permissive")


def _sort_table(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    sort_keys = [(name, "ascending") for name in keys]
    return table.combine_chunks().sort_by(sort_keys, null_placement="at_start")


def _sum_by_keys(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group and sort by ``keys``, which must be the leading columns, and sum the other columns."""
    table = _sort_table(table, keys)
    group_starts = np.flatnonzero(_group_start_mask(table, keys))
    aggregated = table.select(keys).take(group_starts)
    for name in table.column_names[len(keys) :]:
        sums = np.add.reduceat(table[name].to_numpy(), group_starts)
        aggregated = aggregated.append_column(name, pa.array(sums))
    return aggregated


def _group_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows whose keys differ from the previous row's. Nulls compare equal."""
    is_start = np.arange(len(table)) == 0
    for name in keys:
        values = table[name].combine_chunks()
        curr, prev = values[1:], values[:-1]
        differs = pc.coalesce(
            pc.not_equal(curr, prev), pc.xor(curr.is_null(), prev.is_null())
        )
        is_start[1:] |= differs.to_numpy(zero_copy_only=False)
    return is_start
