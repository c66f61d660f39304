"""Tree training data stored in packed chunks, read once per tree level. A row takes one byte per feature and per tree."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starcast.models.tree_draws import bootstrap_draws, sampled_places
from starcast.operators.parcels import pack, pack_numbers, unpack_rows, unpack_numbers
from starcast.session import holding
from starcast.storage.scratch import discard, materialize

MAX_BINS = 32
# Bin boundaries are quantiles of a sample of about this many rows. They are then used to bin all rows.
QUANTILE_SAMPLE_ROWS = 10_000
# Small enough for a chunk to fit in a core's cache. Does not affect results.
ROWS_PER_CHUNK = 2**15
# With any other limit, Spark recomputes the Arrow batch size after every row, which costs several times more than
# sending a narrow row. The limit on rows per batch still applies.
MAX_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))
# Chunks need far more CPU per byte than plain rows, so the usual input partition size would leave cores idle.
SMALL_PARTITIONS_CONF = ("spark.sql.files.maxPartitionBytes", "16m")


class TrainingChunk(NamedTuple):
    """A chunk's labels, weights, bin indices per feature (``bins``) and bootstrap counts per tree (``draws``)."""

    labels: np.ndarray
    weights: np.ndarray
    bins: np.ndarray
    draws: np.ndarray


class _DatasetStats(NamedTuple):
    """Partition count, row count of the largest partition, total row count and total weight."""

    parts: int
    longest: int
    n_rows: int
    weight: float


def materialize_chunks(
    df: DataFrame, n_bootstraps: int, seed: int
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return a materialized table for ``read_chunks``, and the bin boundaries of each feature.

    ``df`` has a label, an integer weight and then the features, and is read once. Bootstrap samples depend on its row
    order and partitioning, and each partition must fit in a task's memory. If ``n_bootstraps`` is 0, a single tree
    uses every row once.
    """
    with holding(df.sparkSession, *MAX_ARROW_BATCH_CONF):
        packed_df = materialize(
            _pack_chunks(df, n_bootstraps, seed), compression="none"
        )
    stats = _DatasetStats(
        *packed_df.selectExpr(
            "max(part) + 1", "max(start + size)", "sum(size)", "sum(weight)"
        ).first()
    )
    bounds = _compute_bin_bounds(packed_df, stats, len(df.columns), seed)

    def bin_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _records(batches):
            labels, weights, *features = (
                column.to_numpy() for column in unpack_rows([chunk["data"]]).columns
            )
            numbers = pack_numbers(np.array([labels, weights]))
            bins = _compress_matrix(bin_features(features, bounds))
            yield _to_record_batch(
                size=chunk["size"], numbers=numbers, bins=bins, draws=chunk["draws"]
            )

    chunks_df = packed_df.mapInArrow(
        bin_chunks, "size long, numbers binary, bins binary, draws binary"
    )
    with holding(df.sparkSession, *SMALL_PARTITIONS_CONF):
        materialized_df = materialize(chunks_df, compression="none")
    discard(packed_df)
    return materialized_df, bounds


def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[TrainingChunk]:
    """Deserialize one partition of the materialized table, one chunk at a time."""
    for chunk in _records(batches):
        size = chunk["size"]
        bins = _decompress_bytes(chunk["bins"])
        draws = _decompress_bytes(chunk["draws"])
        yield TrainingChunk(
            *unpack_numbers(chunk["numbers"], size),
            bins.reshape(-1, size),
            draws.reshape(-1, size),
        )


def bin_features(
    features: Iterable[np.ndarray], bounds: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the bin index of every value of each feature. A value equal to a boundary falls in the lower bin."""
    above_masks = (
        values.astype(float) > feature_bounds[:, None]
        for values, feature_bounds in zip(features, bounds)
    )
    return np.array(
        [mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in above_masks]
    )


def _pack_chunks(df: DataFrame, n_bootstraps: int, seed: int) -> DataFrame:
    """Split each partition into chunks, keyed by partition id (``part``) and row offset (``start``)."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        if not (all_batches := list(batches)):
            return
        table = pa.Table.from_batches(all_batches)
        partition_id = TaskContext.get().partitionId()
        if not all(np.isfinite(column.to_numpy()).all() for column in table.columns):
            raise ValueError(
                "trees can learn only from finite labels, weights and features"
            )
        draws = (
            bootstrap_draws(partition_id, len(table), n_bootstraps, seed)
            if n_bootstraps
            else np.ones(len(table), np.uint8)
        )
        for start in range(0, len(table), ROWS_PER_CHUNK):
            chunk = table.slice(start, ROWS_PER_CHUNK)
            chunk_draws = _compress_matrix(draws[start : start + ROWS_PER_CHUNK].T)
            weight = float(chunk[1].to_numpy().sum())
            yield _to_record_batch(
                part=partition_id,
                start=start,
                size=len(chunk),
                weight=weight,
                data=pack(chunk),
                draws=chunk_draws,
            )

    return df.mapInArrow(
        split_partition,
        "part long, start long, size long, weight double, data binary, draws binary",
    )


def _compute_bin_bounds(
    packed_df: DataFrame, stats: _DatasetStats, n_columns: int, seed: int
) -> list[np.ndarray]:
    fraction = min(QUANTILE_SAMPLE_ROWS / stats.n_rows, 1.0)
    offsets_by_chunk = defaultdict(list)
    for partition_id, row_index in sampled_places(
        packed_df.sparkSession, stats.parts, stats.longest, fraction, seed
    ).collect():
        offsets_by_chunk[partition_id, row_index - row_index % ROWS_PER_CHUNK].append(
            row_index % ROWS_PER_CHUNK
        )

    def take_sampled_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _records(batches):
            if offsets := [
                offset
                for offset in offsets_by_chunk[chunk["part"], chunk["start"]]
                if offset < chunk["size"]
            ]:
                yield _to_record_batch(
                    data=pack_numbers(
                        np.column_stack(
                            unpack_rows([chunk["data"]]).take(offsets).columns
                        )
                    )
                )

    samples = packed_df.mapInArrow(take_sampled_rows, "data binary").collect()
    _, weights, *features = np.vstack(
        [unpack_numbers(row.data, n_columns) for row in samples]
    ).T
    return [
        _compute_quantile_bounds(
            values, weights, fraction * stats.weight, min(MAX_BINS, stats.n_rows)
        )
        for values in features
    ]


def _compute_quantile_bounds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints between sampled values that split them into about ``n_bins`` bins of equal weight.

    As in MLlib, the weight of zero is the sample's ``expected_weight`` minus the weight of all non-zero values.
    """
    distinct, codes = np.unique(values[values != 0], return_inverse=True)
    value_weights = np.bincount(codes, weights[values != 0])
    if (zero_weight := expected_weight - value_weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(codes):
        zero_index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_index, 0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    bounds = []
    target = expected_weight / n_bins
    cum_weights = value_weights.cumsum()
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            bounds.append(midpoint)
            target += expected_weight / n_bins
    # A heavily duplicated sampled row produces a long run of boundaries. Thin them so that bin indices fit in a byte.
    return np.array(bounds[:: len(bounds) // 255 + 1])


def _compress_matrix(matrix: np.ndarray) -> bytes:
    return matrix.size.to_bytes(8) + pa.compress(matrix.tobytes(), "zstd", asbytes=True)


def _decompress_bytes(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed[8:], int.from_bytes(compressed[:8]), "zstd"), np.uint8
    )


def _to_record_batch(**fields: int | float | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields])


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    # Python workers are reused, and would otherwise retain the peak memory of earlier tasks.
    pa.default_memory_pool().release_unused()
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
