"""Store a corpus as binary token ID files that training jobs can read without Spark.

The output folder contains shards, each holding a contiguous range of documents, and a Parquet
``manifest`` with each shard's ``file``, ``first_doc_id``, ``n_docs``, ``n_tokens`` and ``start``
offset in the global token stream. The manifest is written last, and only the files it lists are
part of the dataset. Shard layout:

    token IDs, encoded as ``pfor`` blocks
    byte offset of each block, plus the end offset of the last block
    document IDs
    token offset of each document, plus the end offset of the last document
    footer: block count, document count and the 8-byte ``MAGIC``

All numbers after the blocks are little-endian signed 64-bit integers.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbtime.llm import pfor
from kerbtime.llm.arrays import lengths_to_offsets, iter_chunk_slices
from kerbtime.llm.corpus import get_unique_texts
from kerbtime.llm.tasks import (
    Columns,
    low_footprint_execution,
    map_partitions,
    split_batches,
)
from kerbtime.llm.tokenizing import TextEncoder, encoder_for
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.sinks import folders
from kerbtime.sinks.scratch import Scratch

MAGIC = b"TOKPFOR1"
TEXT_BATCH_BYTES = 1 << 22
TOKEN_BATCH_SIZE = 1 << 18
_FOOTER_BYTES = 16 + len(MAGIC)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# A batch of documents: (document IDs, token count per document, concatenated tokens).
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    by_word: bool = False,
    percentile: float = 95,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write each text's token IDs, followed by ``eos_token_id``, in ``doc_id`` order.

    ``folder`` must not exist yet and must be accessible from every executor. Use ``by_word`` only
    with tokenizers that discard whitespace; see ``CachingWordEncoder``. A null or empty text
    produces only the EOS token. Rows with a null ID are dropped, and duplicate IDs are deduplicated
    by keeping the maximum text. Texts are never truncated, other columns are ignored, and empty
    input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists already; token files are never overwritten."
        )
    folder_uri = folders.to_uri(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = _encode_batches(
            batches, encoder_for(tokenizer_json, by_word), eos_token_id
        )
        for first_batch in encoded:
            yield _write_shard(
                folder_uri, chain([first_batch], encoded), shard_tokens, percentile
            )

    sorted_docs = (
        get_unique_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = map_partitions(
        sorted_docs,
        write_shards,
        "file string, first_doc_id long, n_docs long, n_tokens long",
    )
    with low_footprint_execution(spark), Scratch(spark, "shards") as scratch:
        written_shards = scratch.save(shards.withColumn("stream", lit(0))).rows
        ordered_shards = OrderedGroups.of(written_shards, ["stream"], ["first_doc_id"])
        manifest = ordered_shards.over_earlier(start=(F.sum, col("n_tokens"))).rows
        manifest.fillna(0, ["start"]).drop("stream").write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the EOS token.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    return map_partitions(
        manifest.repartitionByRange(max(manifest.count(), 1), "start"),
        partial(_read_shards, folders.to_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class ShardReader:
    """Random-access reader for an open shard file that reads only the requested blocks."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if not footer.endswith(MAGIC):
            raise ValueError("This is no token shard, or it is cut off.")
        n_blocks, n_docs = np.frombuffer(footer, "<i8", 2).tolist()
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            file.read_at(index_size, file.size() - _FOOTER_BYTES - index_size), "<i8"
        )
        self._block_starts, self.doc_ids, self.doc_starts = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, with offsets relative to this shard."""
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        return pfor.decode(data, offsets[:-1] - offsets[0])[
            n_skipped : n_skipped + stop - start
        ]


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    parts = urlsplit(uri)
    scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    return FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_token_id: int
) -> Iterator[EncodedBatch]:
    for chunk in split_batches(batches, TEXT_BATCH_BYTES):
        tokens, doc_offsets = encoder.encode(chunk["text"])
        for doc_slice in iter_chunk_slices(doc_offsets, TOKEN_BATCH_SIZE):
            offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
            tokens_with_eos = np.insert(
                tokens[offsets[0] : offsets[-1]], offsets[1:] - offsets[0], eos_token_id
            )
            yield chunk["doc_id"][doc_slice].to_numpy().copy(), np.diff(
                offsets
            ) + 1, tokens_with_eos


def _write_shard(
    folder: str, encoded: Iterable[EncodedBatch], shard_tokens: int, percentile: float
) -> Columns:
    """Write documents until the shard is full or the input ends, and return its manifest row.

    Each task attempt uses unique file names, so failed or speculative attempts cannot corrupt a
    file listed in the manifest.
    """
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    file_name = f"{uuid.uuid4().hex}.tokens"
    doc_ids, doc_sizes, block_sizes = [], [], []
    buffer, n_tokens = np.zeros(0, np.uint32), 0
    with file_system.open_output_stream(f"{path}/{file_name}") as file:

        def write_blocks(values: np.ndarray) -> None:
            data, sizes = pfor.encode(values, percentile)
            file.write(data)
            block_sizes.append(sizes)

        for ids, lengths, tokens in encoded:
            doc_ids.append(ids)
            doc_sizes.append(lengths)
            buffer = np.concatenate([buffer, tokens])
            full_blocks, buffer = np.split(
                buffer, [len(buffer) // pfor.BLOCK_SIZE * pfor.BLOCK_SIZE]
            )
            write_blocks(full_blocks)
            n_tokens += len(tokens)
            if n_tokens >= shard_tokens:
                break
        write_blocks(buffer)
        block_lengths, ids, lengths = map(
            np.concatenate, (block_sizes, doc_ids, doc_sizes)
        )
        index = [
            lengths_to_offsets(block_lengths),
            ids,
            lengths_to_offsets(lengths),
            [len(block_lengths), len(ids)],
        ]
        file.write(np.concatenate(index).astype("<i8").tobytes() + MAGIC)
    return {
        "file": [file_name],
        "first_doc_id": ids[:1],
        "n_docs": [len(ids)],
        "n_tokens": [n_tokens],
    }


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    file_system, path = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            shard = ShardReader(file)
            for doc_slice in iter_chunk_slices(shard.doc_starts, TOKEN_BATCH_SIZE):
                offsets = shard.doc_starts[doc_slice.start : doc_slice.stop + 1]
                tokens = shard.tokens(offsets[0], offsets[-1])
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        ids.tobytes()
                        for ids in np.split(tokens, offsets[1:-1] - offsets[0])
                    ],
                }
