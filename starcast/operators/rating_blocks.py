"""Ratings partitioned once by user into materialized blocks, for iterative algorithms.

Joining ratings to a movie table and then to a user table shuffles every rating twice per pass. A block holds
all ratings of its users, so per-user sums complete within one task and are never stored or shuffled. The
values of other factors, such as movies, are shared between blocks. They are hash-partitioned into shards, which
aggregate the blocks' partial sums; each block then receives totals only for the values it contains. A pass
therefore shuffles a few packed numbers per block and value, and no ratings. Totals that many passes read can be
sent once and stored with the blocks.

A hot user, one with too many ratings for a single block, is spread across all blocks and shared like a movie.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.operators.joins import lookup
from starcast.operators.parcels import (
    pack_rows,
    pack,
    pack_numbers,
    group_indices_by_value,
    unpack_rows,
    unpack_numbers,
)
from starcast.operators.partitions import (
    get_broadcast_threshold,
    estimate_size_bytes,
    union_all,
)
from starcast.operators.skew import build_hot_key_predicate
from starcast.storage.buckets import get_bucket_keys
from starcast.storage.scratch import (
    discard,
    append_to_buckets,
    materialize,
    materialize_buckets,
)

# Target number of ratings per task. Does not affect results.
RATINGS_PER_BLOCK = 3_000_000

# Sentinel for a record with no block or no shard. Values with no shard are local to their block.
_UNASSIGNED = -1
_RECORD_SCHEMA = (
    "block int, shard int, factor string, name string, size int, data binary"
)
_RECORD_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.int32(),
    pa.binary(),
)

# The totals a pass depends on, as (factor, name) pairs, where the name is the one returned by ``add_up``.
type Needs = Iterable[tuple[str, str]]
type Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray]


class _PackedRecord(NamedTuple):
    """Serialized ``data`` for ``size`` rows of a block, or for ``size`` values of a factor."""

    block: int
    shard: int
    factor: str
    name: str
    size: int
    data: bytes


class Block:
    """Task-local view of one block. Factor columns are dictionary-encoded as 0-based indices into ``values``."""

    def __init__(self, records: Iterable[_PackedRecord]):
        self._records = defaultdict(list)
        for record in sorted(records, key=lambda r: r.shard):
            self._records[record.factor, record.name].append(record)
        self._unpacked = {}

    def column(self, name: str) -> np.ndarray:
        """Return a null-free column as a NumPy array. Rows are sorted by user and movie."""
        if name not in self._unpacked:
            self._unpacked[name] = self._table("", "rows", [name])[name].to_numpy()
        return self._unpacked[name]

    def original(self, name: str) -> pa.Array | pa.ChunkedArray:
        """Return a column with any dictionary codes decoded to their original values."""
        return (
            self.values(name).take(self.column(name))
            if self.size(name)
            else self._table("", "rows", [name])[name]
        )

    def values(self, factor: str) -> pa.Array:
        """Return the factor's distinct values in this block."""
        return self._table(factor, "values")["value"].combine_chunks()

    def visitors(self) -> pa.Table | None:
        """Return the side input rows routed to this block for the current pass, if any."""
        return self._table("", "visitors") if self._records["", "visitors"] else None

    def size(self, factor: str) -> int:
        """Return the number of distinct values of the factor in this block."""
        return sum(record.size for record in self._records[factor, "values"])

    def own_size(self, factor: str) -> int:
        """Return the number of block-local values of the factor. They come first in ``values``."""
        return sum(
            record.size
            for record in self._records[factor, "values"]
            if record.shard == _UNASSIGNED
        )

    def totals(
        self,
        factor: str,
        name: str,
        own: Callable[[], np.ndarray] | None,
        row_index: int | None = None,
    ) -> np.ndarray:
        """Return the global totals, or only row ``row_index``; ``own`` computes the totals of block-local values."""
        n_local = self.own_size(factor)
        shared_records = self._records[factor, name]
        parts = [own()[..., :n_local]] if n_local else []
        if self.size(factor) > n_local:
            if (factor, name) not in self._unpacked:
                self._unpacked[factor, name] = np.hstack(
                    [
                        unpack_numbers(record.data, record.size)
                        for record in shared_records
                    ]
                )
            parts.append(
                self._unpacked[factor, name][
                    slice(None) if row_index is None else row_index
                ]
            )
        return np.concatenate(parts, axis=-1)

    def to_shards(
        self, factor: str, name: str, partial_sums: np.ndarray
    ) -> Iterator[_PackedRecord]:
        """Split ``partial_sums``, which has one column per value, into one record per shard."""
        offset = 0
        for record in self._records[factor, "values"]:
            if record.shard != _UNASSIGNED:
                yield record._replace(
                    name=name,
                    data=pack_numbers(partial_sums[:, offset : offset + record.size]),
                )
            offset += record.size

    def _table(
        self, factor: str, name: str, columns: Sequence[str] | None = None
    ) -> pa.Table:
        return unpack_rows(
            (record.data for record in self._records[factor, name]), columns
        )


class BlockRows:
    """A block's rows, optionally filtered to those with ``part`` in ``parts``. Each is weighted by ``copies``."""

    def __init__(self, block: Block, parts: Sequence[int] | None = None):
        self._block, self._columns = block, {}
        self._places = (
            slice(None)
            if parts is None
            else np.flatnonzero(np.isin(block.column("part"), parts))
        )

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._columns:
            self._columns[name] = self._block.column(name)[self._places]
        return self._columns[name]

    def sums(self, factor: str, row_values: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the weighted sum of ``row_values`` grouped by ``factor``; by default, the row counts."""
        return np.bincount(
            self[factor], self["copies"] * row_values, self._block.size(factor)
        )


class RatingBlocks:
    """All columns of ``df``, which should be cheap to read, stored in blocks with ``factors`` dictionary-encoded.

    The partition key is ``user_id`` if it is a factor, otherwise the first factor. A hot user's ratings of one
    movie are colocated and duplicates are collapsed into a ``copies`` count; with ``merge_copies`` off they remain
    separate rows and are also spread across blocks.
    """

    def __init__(
        self, df: DataFrame, factors: Sequence[str], merge_copies: bool = True
    ):
        spark, factors = df.sparkSession, list(dict.fromkeys(factors))
        num_cores = spark.sparkContext.defaultParallelism
        n_blocks = num_cores * max(
            math.ceil(df.count() / RATINGS_PER_BLOCK / num_cores), 1
        )
        key = "user_id" if "user_id" in factors else [*factors, *df.columns][0]
        self._key = key
        self._types = dict(df.dtypes)
        self._labels = get_bucket_keys(spark, n_blocks)
        self._hot_test = build_hot_key_predicate(df, key, 4 * n_blocks)
        self._totals: dict[str, DataFrame] = {}
        self._delivered: set[str] = set()
        self._numbers = count()

        def encode(payloads: pa.Table) -> pa.Table:
            return _table(
                _encode_block(
                    payloads["_block"][0].as_py(),
                    payloads["parcel"].to_pylist(),
                    factors,
                    key,
                    bucket_keys,
                )
            )

        def build_routes(records: pa.Table) -> pa.Table:
            return _table(_build_shard_routes(_records(records)))

        bucket_keys = self._labels
        packed_df = pack_rows(
            self._addressed(df, merge_copies), "_block", key
        ).repartition(n_blocks, "_block")
        self._blocks = materialize_buckets(
            packed_df.groupBy("_block").applyInArrow(encode, _RECORD_SCHEMA),
            "block",
            n_blocks,
        )
        shared_df = self._blocks.where(f"shard != {_UNASSIGNED}").repartition(
            n_blocks, "shard"
        )
        self._shards = materialize_buckets(
            shared_df.groupBy("shard").applyInArrow(build_routes, _RECORD_SCHEMA),
            "shard",
            n_blocks,
        )

    def map(
        self,
        func: Callable[[Block], Columns | None],
        schema: StructType | str,
        dependencies: Needs = (),
        visitors: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block; rows of the side input ``visitors`` go to every block holding their user."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)

        def apply_with_messages(
            block_records: pa.Table, messages: pa.Table
        ) -> pa.Table:
            return _build_typed_table(
                (
                    func(Block(_records(block_records, messages)))
                    if len(block_records)
                    else None
                ),
                arrow_schema,
            )

        def apply_without_messages(block_records: pa.Table) -> pa.Table:
            return apply_with_messages(block_records, block_records.slice(0, 0))

        dependencies, message_dfs = list(dependencies), (
            [] if visitors is None else [self._visits(visitors)]
        )
        if (
            totals_df := self._read(
                dep for dep in dependencies if dep[1] not in self._delivered
            )
        ) is not None:
            message_dfs.append(self._mail(totals_df))
        colocated_names = sorted(
            self._delivered.intersection(name for _, name in dependencies)
        )
        grouped_blocks = self._blocks.where(
            col("name").isin("values", "rows", *colocated_names)
        ).groupBy("block")
        if not message_dfs:
            return grouped_blocks.applyInArrow(apply_without_messages, schema)
        return grouped_blocks.cogroup(
            union_all(message_dfs).groupBy("block")
        ).applyInArrow(apply_with_messages, schema)

    def deliver(self, name: str) -> None:
        """Store each block's slice of the named totals with the block, so that later passes need not shuffle them."""
        if name in self._totals.keys() - self._delivered:
            messages_df = self._mail(self._totals[name]).repartition(
                len(self._labels), "block"
            )
            self._blocks = append_to_buckets(self._blocks, messages_df, "block")
            self._delivered.add(name)

    def add_up(
        self,
        compute_sums: Callable[[Block, Sequence[str]], Mapping[str, np.ndarray]],
        factors: Sequence[str],
        dependencies: Needs = (),
        finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> str:
        """Aggregate the shared values of ``factors``, apply ``finalize``, store the totals and return their name.

        ``compute_sums`` returns a block's partial sums for each factor that has shared values, one column per value.
        """
        name = f"totals_{next(self._numbers)}"
        shared_factors = [
            factor for factor in factors if factor != self._key or self._hot_test
        ]

        def pack_partial_sums(block: Block) -> Columns:
            matrices = compute_sums(block, shared_factors).items()
            return _table(
                record
                for factor, matrix in matrices
                for record in block.to_shards(factor, name, matrix)
            ).columns

        def merge_partial_sums(routes: pa.Table, partials: pa.Table) -> pa.Table:
            return _table(
                _sum_partial_aggregates(_records(routes), _records(partials), finalize)
            )

        if shared_factors:
            grouped_partials = self.map(
                pack_partial_sums, _RECORD_SCHEMA, dependencies
            ).groupBy("shard")
            self._totals[name] = materialize(
                self._shards.groupBy("shard")
                .cogroup(grouped_partials)
                .applyInArrow(merge_partial_sums, _RECORD_SCHEMA)
            )
        return name

    def evaluate(
        self,
        factor: str,
        expressions: Sequence[str],
        lookup_df: DataFrame | None = None,
    ) -> str:
        """Evaluate SQL ``expressions`` on the factor's shared values, store them as totals and return their name.

        The expressions may also reference columns of ``lookup_df``, which must have at most one row per value.
        """
        name = f"totals_{next(self._numbers)}"

        def unpack_values(records: pa.Table) -> pa.Table:
            values = Block(_records(records)).values(factor)
            shard_ids = pa.repeat(records["shard"][0], len(values))
            return pa.table(
                {"shard": shard_ids, "place": np.arange(len(values)), factor: values}
            )

        def pack_results(results: pa.Table) -> pa.Table:
            matrix = np.array(
                [column.to_numpy() for column in results.sort_by("place").columns[2:]]
            )
            return _table(
                [
                    _PackedRecord(
                        _UNASSIGNED,
                        results["shard"][0].as_py(),
                        factor,
                        name,
                        len(results),
                        pack_numbers(matrix),
                    )
                ]
            )

        schema = f"shard int, place bigint, {factor} {self._types[factor]}"
        values_df = (
            self._shared_values(factor)
            .groupBy("shard")
            .applyInArrow(unpack_values, schema)
        )
        if lookup_df is not None:
            values_df = lookup(values_df, lookup_df)
        results_df = values_df.selectExpr(
            "shard",
            "place",
            *(f"{sql} AS row_{index}" for index, sql in enumerate(expressions)),
        )
        self._totals[name] = materialize(
            results_df.groupBy("shard").applyInArrow(pack_results, _RECORD_SCHEMA)
        )
        return name

    def per_value(
        self,
        factor: str,
        func: Callable[[Block], Columns],
        columns_ddl: str,
        dependencies: Needs,
    ) -> DataFrame:
        """Return one row per value of ``factor``, with the ``columns_ddl`` that ``func`` computes from its totals."""
        dependencies, schema = list(dependencies), StructType.fromDDL(
            f"{factor} {self._types[factor]}, {columns_ddl}"
        )
        arrow_schema = to_arrow_schema(schema)

        def apply_to_shard(values: pa.Table, totals: pa.Table) -> pa.Table:
            shard = Block(_records(values, totals))
            return _build_typed_table(
                [shard.values(factor), *func(shard)], arrow_schema
            )

        def apply_to_block(block: Block) -> Columns:
            return [
                column[: block.own_size(factor)]
                for column in (block.values(factor), *func(block))
            ]

        result_dfs = (
            [self.map(apply_to_block, schema, dependencies)]
            if factor == self._key
            else []
        )
        if (
            totals_df := self._read(dep for dep in dependencies if dep[0] == factor)
        ) is not None:
            grouped_values = self._shared_values(factor).groupBy("shard")
            result_dfs.append(
                grouped_values.cogroup(totals_df.groupBy("shard")).applyInArrow(
                    apply_to_shard, schema
                )
            )
        return union_all(result_dfs)

    def keep_only(self, dependencies: Needs) -> None:
        """Discard all stored totals that are not in ``dependencies``."""
        discard(
            *(
                self._totals.pop(name)
                for name in self._totals.keys() - {name for _, name in dependencies}
            )
        )

    def __enter__(self) -> "RatingBlocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keep_only(())
        discard(self._blocks, self._shards)

    def _block_of(self, *hash_cols: Column | str) -> Column:
        bucket_keys = expr(f"array({', '.join(map(str, self._labels))})")
        return bucket_keys[
            pmod(xxhash64(*hash_cols), lit(len(self._labels))).cast("int")
        ]

    def _addressed(self, df: DataFrame, merge_copies: bool) -> DataFrame:
        """Add the ``copies`` weight, the target ``_block`` and the ``_is_hot`` flag for hot users."""
        weighted_df = df.withColumn("copies", lit(1.0))
        cold_df = weighted_df.withColumns(
            {"_is_hot": lit(False), "_block": self._block_of(self._key)}
        )
        if not self._hot_test:
            return cold_df
        if merge_copies:
            hot_df = (
                df.where(self._hot_test)
                .groupBy(*df.columns)
                .agg(expr("double(count(*)) AS copies"))
            )
            has_user_movie_key = self._key == "user_id" and "movie_id" in df.columns
            hash_cols = ["user_id", "movie_id"] if has_user_movie_key else df.columns
        else:
            hot_df = weighted_df.where(self._hot_test)
            hash_cols = [spark_partition_id(), *df.columns]
        hot_df = hot_df.withColumns(
            {"_is_hot": lit(True), "_block": self._block_of(*hash_cols)}
        )
        return cold_df.where(f"NOT ({self._hot_test})").unionByName(hot_df)

    def _mail(self, totals_df: DataFrame) -> DataFrame:
        def route_totals(routes: pa.Table, shard_totals: pa.Table) -> pa.Table:
            return _table(
                _route_totals_to_blocks(_records(routes), _records(shard_totals))
            )

        grouped_routes = self._shards.where("name = 'places'").groupBy("shard")
        return grouped_routes.cogroup(totals_df.groupBy("shard")).applyInArrow(
            route_totals, _RECORD_SCHEMA
        )

    def _visits(self, visitors: DataFrame) -> DataFrame:
        key_block = array(self._block_of(col(self._key).cast(self._types[self._key])))
        target_blocks = when(
            expr(self._hot_test or "false"), lit(self._labels)
        ).otherwise(key_block)
        packed_df = pack_rows(
            visitors.withColumn("_block", explode(target_blocks)), "_block"
        )
        return packed_df.selectExpr(
            "_block", str(_UNASSIGNED), "''", "'visitors'", "0", "parcel"
        ).toDF(*_PackedRecord._fields)

    def _shared_values(self, factor: str) -> DataFrame:
        return self._shards.where((col("name") == "values") & (col("factor") == factor))

    def _read(self, dependencies: Needs) -> DataFrame | None:
        factors_by_name = defaultdict(set)
        for factor, name in dependencies:
            if name in self._totals:
                factors_by_name[name].add(factor)
        totals_dfs = [
            self._totals[name].where(col("factor").isin(sorted(factors)))
            for name, factors in factors_by_name.items()
        ]
        return union_all(totals_dfs) if totals_dfs else None


def may_exceed_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether per-user or per-movie tables of ``df`` may be too large to broadcast, forcing shuffle joins."""
    return estimate_size_bytes(df) > get_broadcast_threshold(df.sparkSession)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(matrix.shape[1] + 1) * len(matrix), matrix.T.ravel()
    )


def _encode_block(
    block: int,
    payloads: list[bytes],
    factors: list[str],
    key: str,
    bucket_keys: list[int],
) -> Iterator[_PackedRecord]:
    """Yield a block's distinct factor values by shard, then its rows dictionary-encoded in that value order."""
    columns = {}
    for name in unpack_rows(payloads[:1]).drop_columns("_is_hot").column_names:
        columns[name] = unpack_rows(payloads, [name])[name].combine_chunks()
        if name not in factors:
            continue
        encoded = pc.dictionary_encode(columns[name], "encode")
        values = encoded.dictionary
        value_indices = encoded.indices.to_numpy()
        shards = np.array(bucket_keys)[
            _compute_stable_hashes(values) % len(bucket_keys)
        ]
        if name == key:
            shards[
                value_indices[~unpack_rows(payloads, ["_is_hot"])["_is_hot"].to_numpy()]
            ] = _UNASSIGNED
        codes, offset = np.empty(len(values), np.int32), 0
        for shard, indices in group_indices_by_value(shards):
            codes[indices], offset = np.arange(
                offset, offset + len(indices)
            ), offset + len(indices)
            yield _PackedRecord(
                block,
                shard,
                name,
                "values",
                len(indices),
                pack(pa.table({"value": values.take(indices)})),
            )
        columns[name] = codes[value_indices]
    table = pa.table(columns)
    if key in factors:
        movie_codes = columns["movie_id"] if "movie_id" in factors else 0
        table = table.take(
            np.argsort(columns[key].astype(np.int64) * 2**31 + movie_codes)
        )
    yield _PackedRecord(block, _UNASSIGNED, "", "rows", len(table), pack(table))


def _compute_stable_hashes(values: pa.Array) -> np.ndarray:
    """Return hashes that are deterministic across processes."""
    if pa.types.is_integer(values.type):
        return values.fill_null(0).to_numpy().astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
    return np.array([zlib.crc32(repr(value).encode()) for value in values.to_pylist()])


def _build_shard_routes(records: Iterable[_PackedRecord]) -> Iterator[_PackedRecord]:
    """Yield a shard's distinct values and, for each block, the indices of that block's values among them."""
    for factor_records in _group_by_factor(records).values():
        encoded = pc.dictionary_encode(
            unpack_rows(r.data for r in factor_records)["value"].combine_chunks(),
            "encode",
        )
        values = encoded.dictionary
        indices = encoded.indices.to_numpy()
        offset = 0
        yield factor_records[0]._replace(
            block=_UNASSIGNED, size=len(values), data=pack(pa.table({"value": values}))
        )
        for record in factor_records:
            yield record._replace(
                name="places", data=pack_numbers(indices[offset : offset + record.size])
            )
            offset += record.size


def _sum_partial_aggregates(
    routes: Iterable[_PackedRecord],
    partials: Iterable[_PackedRecord],
    finalize: Callable[[np.ndarray], np.ndarray],
) -> Iterator[_PackedRecord]:
    """Sum the per-block ``partials`` and yield the shard's finalized totals for each factor."""
    routing_table = {(route.factor, route.block): route for route in routes}
    for factor, factor_partials in _group_by_factor(partials).items():
        size = routing_table[factor, _UNASSIGNED].size
        totals = None
        for partial in factor_partials:
            sums = unpack_numbers(partial.data, partial.size)
            totals = np.zeros((len(sums), size)) if totals is None else totals
            totals[:, _places(routing_table[factor, partial.block])] += sums
        yield factor_partials[0]._replace(
            block=_UNASSIGNED, size=size, data=pack_numbers(finalize(totals))
        )


def _route_totals_to_blocks(
    routes: Iterable[_PackedRecord], totals: Iterable[_PackedRecord]
) -> Iterator[_PackedRecord]:
    """Yield, for each block, the shard's totals for the values that the block contains."""
    routes_by_factor = _group_by_factor(routes)
    for record in totals:
        matrix = unpack_numbers(record.data, record.size)
        for route in routes_by_factor[record.factor]:
            yield route._replace(
                name=record.name, data=pack_numbers(matrix[:, _places(route)])
            )


def _places(route: _PackedRecord) -> np.ndarray:
    return unpack_numbers(route.data, route.size)[0].astype(np.intp)


def _group_by_factor(
    records: Iterable[_PackedRecord],
) -> dict[str, list[_PackedRecord]]:
    grouped = defaultdict(list)
    for record in sorted(records, key=lambda r: r.block):
        grouped[record.factor].append(record)
    return grouped


def _records(*tables: pa.Table) -> list[_PackedRecord]:
    return [_PackedRecord(**row) for table in tables for row in table.to_pylist()]


def _table(records: Iterable[_PackedRecord]) -> pa.Table:
    return pa.Table.from_pylist(
        [record._asdict() for record in records],
        pa.schema(zip(_PackedRecord._fields, _RECORD_TYPES)),
    )


def _build_typed_table(columns: Columns | None, schema: pa.Schema) -> pa.Table:
    """Build a table from ``columns`` cast to ``schema``, in record batches small enough to transfer individually."""
    if columns is None or not len(columns[0]):
        return schema.empty_table()
    return pa.Table.from_batches(
        pa.table(list(columns), names=schema.names).cast(schema).to_batches(2**16)
    )
