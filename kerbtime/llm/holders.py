"""Look up corpus-wide key totals for each piece of text without exploding to one row per key.

A corpus has hundreds of keys per piece, and sorting and joining them as rows costs far more than
computing them, so they stay packed in binary columns. Pieces are hash-partitioned into blocks,
each block shuffles its distinct keys to buckets, and each bucket returns totals for the keys that
occur in multiple blocks. A hot key present in every piece costs only one record per block, and
block and bucket sizes stay constant as the corpus grows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from kerbtime.llm.arrays import concat_ranges, mix64
from kerbtime.llm.tasks import Columns, arrow_schema, ship_library

PIECE_KEY = ["doc_id", "piece"]
# A Python worker needs tens of megabytes to process a block with this many keys.
KEYS_PER_BLOCK = 1 << 17

_KEY_TOTALS_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("piece", "<i4"), ("weight", "<i8")]
)


class PieceBlock(NamedTuple):
    """A block of pieces and their entries.

    For each entry, ``owner`` is the row index of its piece. ``totals`` holds its key's corpus-wide
    sum of ``weight``, and the ``doc_id`` and ``piece`` of the key's first occurrence.
    """

    doc_id: np.ndarray
    piece: np.ndarray
    entries: np.ndarray
    owner: np.ndarray
    totals: np.ndarray

    def columns(self, **extra_columns) -> Columns:
        """Return the id columns and any extra columns, with one row per piece."""
        return {"doc_id": self.doc_id, "piece": self.piece, **extra_columns}

    def bounds(self, row_indices: np.ndarray) -> np.ndarray:
        """Return each piece's offsets into an array, given the sorted piece row of each element."""
        return row_indices.searchsorted(np.arange(len(self.doc_id) + 1))


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with one record per ``key``; omitted fields default to zero."""
    records = np.zeros(len(fields["key"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize records into a binary column, with one row per pair of consecutive offsets."""
    data = records.tobytes()
    byte_offsets = (offsets * records.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into its records and the row index of each record."""
    rows = column.to_pylist()
    lengths = np.fromiter(map(len, rows), np.int64, len(rows)) // dtype.itemsize
    return np.frombuffer(b"".join(rows), dtype), np.repeat(
        np.arange(len(rows)), lengths
    )


def map_with_key_totals(
    pieces: DataFrame,
    dtype: np.dtype,
    n_keys: int,
    func: Callable[[PieceBlock], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of pieces, with the corpus-wide totals of its keys attached.

    ``pieces`` has ``doc_id``, ``piece`` and ``entries``, which holds packed records with a ``key``
    and a ``weight``. ``n_keys`` is the estimated record count and only affects partitioning.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    n_partitions = max(
        -(-n_keys // KEYS_PER_BLOCK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    output_schema = arrow_schema(schema)

    def compute_partial_totals(block_rows: pa.Table) -> pa.Table:
        totals, _ = _compute_block_totals(
            block_rows, *unpack_records(block_rows["entries"], dtype)
        )
        buckets = ((totals["key"] >> 32) + 2**31) * n_partitions >> 32
        offsets = _group_offsets(buckets)
        block_ids = pa.repeat(block_rows["block"][0], len(offsets) - 1)
        columns = [
            buckets[offsets[:-1]],
            block_ids,
            offsets[:-1],
            pack_records(totals, offsets),
        ]
        return pa.table(columns, ["bucket", "block", "first", "totals"])

    def process_block(block_rows: pa.Table, shared_rows: pa.Table) -> pa.Table:
        entries, row_indices = unpack_records(block_rows["entries"], dtype)
        totals, key_indices = _compute_block_totals(block_rows, entries, row_indices)
        if shared_rows.num_rows:
            shared_totals, _ = unpack_records(shared_rows["totals"], _KEY_TOTALS_DTYPE)
            for name in (*PIECE_KEY, "weight"):
                totals[name][shared_totals["key"]] = shared_totals[name]
        ids = (block_rows[name].to_numpy() for name in PIECE_KEY)
        return pa.table(
            dict(
                func(PieceBlock(*ids, entries, row_indices, totals.take(key_indices)))
            ),
            schema=output_schema,
        )

    block_id = pmod(xxhash64(*PIECE_KEY), lit(n_partitions)).alias("block")
    blocks = pieces.select(*PIECE_KEY, "entries", block_id).groupBy("block")
    shared_totals_df = (
        blocks.applyInArrow(
            compute_partial_totals, "bucket long, block long, first long, totals binary"
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_shared_keys, "block long, totals binary")
    )
    return blocks.cogroup(shared_totals_df.groupBy("block")).applyInArrow(
        process_block, schema
    )


def _aggregate_shared_keys(asked: pa.Table) -> pa.Table:
    """Aggregate keys that occur in multiple blocks, replacing ``key`` with its index per block."""
    partial_totals, row_indices = unpack_records(asked["totals"], _KEY_TOTALS_DTYPE)
    totals, key_indices = _sum_by_key(partial_totals)
    shared_indices = np.flatnonzero(np.bincount(key_indices)[key_indices] > 1)
    shared_totals = totals.take(key_indices[shared_indices])
    shared_totals["key"] = concat_ranges(
        asked["first"].to_numpy(), np.bincount(row_indices)
    )[shared_indices]
    offsets = _group_offsets(row_indices[shared_indices])
    block_ids = asked["block"].take(row_indices[shared_indices[offsets[:-1]]])
    return pa.table(
        {"block": block_ids, "totals": pack_records(shared_totals, offsets)}
    )


def _compute_block_totals(
    block_rows: pa.Table, entries: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids = {name: block_rows[name].to_numpy()[row_indices] for name in PIECE_KEY}
    # Rehash to avoid skew: bucketing uses the high bits, which are mostly zero in MinHash values.
    keys = mix64(entries["key"].astype(np.uint64)).view(np.int64)
    return _sum_by_key(
        build_records(_KEY_TOTALS_DTYPE, key=keys, weight=entries["weight"], **ids)
    )


def _sum_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-key totals sorted by key, and each input record's index into those totals."""
    # Workers are reused across tasks, and Arrow would otherwise retain memory from earlier groups.
    pa.default_memory_pool().release_unused()
    order = records["key"].argsort()
    records = records.take(order)
    offsets = _group_offsets(records["key"])
    group_starts = offsets[:-1]
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    totals = records.take(group_starts)
    np.minimum.at(
        min_doc_id := totals["doc_id"].copy(), group_ids, records["doc_id"].copy()
    )
    masked_pieces = np.where(
        records["doc_id"] == min_doc_id[group_ids],
        records["piece"],
        np.iinfo(np.int32).max,
    )
    np.minimum.at(min_piece := masked_pieces[group_starts], group_ids, masked_pieces)
    totals["doc_id"], totals["piece"] = min_doc_id, min_piece
    totals["weight"] = np.diff(records["weight"].cumsum()[offsets[1:] - 1], prepend=0)
    key_indices = np.empty_like(order)
    key_indices[order] = group_ids
    return totals, key_indices


def _group_offsets(sorted_values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)
