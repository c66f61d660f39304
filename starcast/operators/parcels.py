"""Serialization of rows and numeric arrays into compressed binary payloads to reduce shuffle size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# A task packs and flushes its buffered rows once they reach this size.
MAX_BUFFER_BYTES = 48 * 2**20

_BYTE_SHUFFLE_TYPES = (pa.int32(), pa.int64(), pa.float32())


def pack(table: pa.Table) -> bytes:
    """Serialize ``table`` to a zstd-compressed Parquet payload.

    Ids and timestamps repeat less within each payload as a table is split further, making dictionary encoding
    more costly. They use byte stream split encoding instead, whose efficiency does not depend on payload size.
    """
    column_encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in table.schema
        if field.type in _BYTE_SHUFFLE_TYPES
    }
    dictionary_columns = [
        name for name in table.column_names if name not in column_encodings
    ]
    sink = pa.BufferOutputStream()
    encoding_options = {
        "use_dictionary": dictionary_columns,
        "column_encoding": column_encodings,
    }
    pq.write_table(
        table, sink, compression="zstd", write_statistics=False, **encoding_options
    )
    return sink.getvalue().to_pybytes()


def unpack_rows(
    payloads: Iterable[bytes], columns: Sequence[str] | None = None
) -> pa.Table:
    """Deserialize one or more payloads into a single table, preserving row order."""
    return pa.concat_tables(
        pq.ParquetFile(pa.BufferReader(payload)).read(columns, use_threads=False)
        for payload in payloads
    )


def pack_numbers(values: np.ndarray) -> bytes:
    """Losslessly compress an array of doubles. Byte shuffling first reduces counts to about one byte each."""
    byte_planes = (
        np.ascontiguousarray(values, np.float64)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack_numbers(payload: bytes, num_columns: int) -> np.ndarray:
    """Decompress the output of ``pack_numbers`` into a matrix with ``num_columns`` columns."""
    byte_planes = np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(8, -1), axis=1)
        .view(np.float64)
        .reshape(-1, num_columns)
    )


def pack_rows(
    df: DataFrame, partition_col: str, sort_by: str | None = None
) -> DataFrame:
    """Pack rows without a shuffle; each ``parcel`` payload holds rows with the same integer ``partition_col``.

    If ``sort_by`` is given, each payload is sorted by that column, which then compresses to almost nothing.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            data = table.drop_columns(partition_col).combine_chunks()
            sort_indices = (
                pc.sort_indices(data[sort_by]).to_numpy()
                if sort_by
                else np.arange(len(table))
            )
            for partition_id, indices in group_indices_by_value(
                table[partition_col].to_numpy()[sort_indices]
            ):
                columns = [
                    pa.array([partition_id], pa.int32()),
                    pa.array([pack(data.take(sort_indices[indices]))], pa.binary()),
                ]
                yield pa.record_batch(columns, names=[partition_col, "parcel"])

    return df.mapInArrow(pack_batches, f"{partition_col} int, parcel binary")


def repartition_packed(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Partition rows exactly like ``df.repartition(num_partitions, *keys)``, but shuffle them as packed payloads."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"]:
                yield from unpack_rows([payload.as_py()]).to_batches(2**16)

    packed_df = pack_rows(
        df.withColumn("_partition", pmod(F.hash(*keys), lit(num_partitions))),
        "_partition",
    )
    return packed_df.repartitionById(num_partitions, "_partition").mapInArrow(
        unpack_batches, df.schema.toNullable()
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the distinct ``values`` in ascending order, each with the indices where it occurs."""
    sort_indices = np.argsort(values, kind="stable")
    distinct_values, offsets = np.unique(values[sort_indices], return_index=True)
    return zip(distinct_values.tolist(), np.split(sort_indices, offsets[1:]))


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
