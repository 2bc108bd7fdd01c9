"""Find and remove passages that are exact or near duplicates of text in a document with a lower id.

A run is a sequence of ``min_words`` consecutive words. Compact windows assign each run a min-hash
signature under each of several hash functions. In the first pass, a window collides only with the
first occurrence of its signature, so a passage shared by a third of the corpus costs one record per
copy. An interval join finds the runs that collide with the same source under enough hash functions,
and the two texts are then compared.

A run's collisions may be spread over several sources, for example when it consists of boilerplate
phrases. Such runs are matched on a hash of all their words. No exact duplicate is therefore missed:
its first copy is either the first occurrence under enough hashes, or collides under the others.

A high-collision run that is not yet fully removed may be a near duplicate of any earlier run that
matches it under enough hashes. It is compared with all of them, except those ruled out by its rare
shingles (probes). Batches grow until the run is fully removed or no candidates remain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbtime.llm.alignment import min_required_matches
from kerbtime.llm.arrays import lengths_to_offsets, odd_multipliers, concat_ranges
from kerbtime.llm.compact_windows import (
    MAX_TOKENS,
    compact_windows,
    fast_isin,
    flag_dense_windows,
    find_similar_spans,
)
from kerbtime.llm.corpus import get_unique_texts
from kerbtime.llm.holders import (
    PIECE_KEY,
    PieceBlock,
    map_with_key_totals,
    pack_records,
    build_records,
    unpack_records,
)
from kerbtime.llm.probes import choose_probes, prefilter_runs, max_probe_distance
from kerbtime.llm.spans import find_overlaps_at_depth, merge_spans
from kerbtime.llm.tasks import Columns, low_footprint_execution, map_chunks
from kerbtime.llm.words import WordBatch, ngram_hashes
from kerbtime.operators.joins import splittable_join, union_all
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.sinks.scratch import Scratch, Written, materialize

_PASSAGES_SCHEMA = "array<struct<start: long, stop: long, source_id: long>>"
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_PACKED_SCHEMA = "doc_id long, piece long, entries binary"
# Approximate candidates per probe in the first batch, and the multiplier for each later batch.
INITIAL_BATCH_SIZE = 4
BATCH_GROWTH_FACTOR = 32
# Approximate size of a word plus its separator; only affects how the work is partitioned.
AVG_BYTES_PER_WORD = 6

# Record layouts for a piece's packed entries; start and stop are relative to its first word.
_WINDOW_DTYPE = np.dtype(
    [("key", "<i8"), ("weight", "?"), ("start", "<u2"), ("stop", "<u2")]
)
_RUN_DTYPE = np.dtype([("key", "<i8"), ("weight", "?"), ("start", "<u2")])
_SHINGLE_DTYPE = np.dtype(
    [("key", "<i8"), ("weight", "?"), ("seen_before", "?"), ("holders", "<i8")]
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passage search settings. The defaults compare 94% of isolated runs at the threshold.

    Texts are split into overlapping pieces of ``piece_runs`` run start positions each, so the cost
    of a comparison does not depend on document length.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 5
    enough: int = 3
    piece_runs: int = 1000

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 1 <= self.enough <= self.hashes):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and enough from 1 to hashes."
            )
        if not 1 <= self.width <= MAX_TOKENS - self.piece_runs:
            raise ValueError(
                f"A run must hold a shingle, and a piece at most {MAX_TOKENS}."
            )

    @property
    def width(self) -> int:
        """Number of shingles in a run of ``min_words`` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """Minimum number of a run's shingles that a source must contain to reach the threshold."""
        return math.ceil(min_required_matches(2 * self.width, self.threshold))


def find_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source_id`` and word offsets ``start`` and ``stop`` per duplicate passage.

    Matching ignores case, ASCII punctuation and repetition within a document. Null and short texts
    yield no passages. Rows with a null id are dropped, and duplicate ids resolve to the greatest
    text. Texts are not truncated, other columns are ignored, and an empty input returns an empty
    result.
    """
    spark = docs.sparkSession
    search = search or PassageSearchConfig()
    texts = get_unique_texts(docs)
    with low_footprint_execution(spark), Scratch(spark, "passages") as scratch:
        windows = scratch.save(
            _find_candidate_pieces(texts, search), entries=_count(_WINDOW_DTYPE)
        )
        with Scratch(spark, "comparison") as comparison_scratch:
            compared = _compare_candidates(
                windows.rows.drop("entries"), texts, search, comparison_scratch
            )
            compared = comparison_scratch.save(compared, entries=_count(_RUN_DTYPE))
            duplicates = compared.rows.select("doc_id", inline("passages"))
            duplicates = duplicates.unionByName(
                _find_exact_duplicates(compared, search)
            )
            duplicates = scratch.save(
                merge_spans(duplicates, ["doc_id", "source_id"])
            ).rows
            unresolved_runs = scratch.save(
                _find_unresolved_runs(compared.rows, duplicates, search)
            )
        if unresolved_runs.row_count:
            pieces = _find_matching_pieces(
                unresolved_runs.rows, windows, texts, search, scratch
            )
            remaining = _find_remaining_duplicates(
                unresolved_runs.rows, pieces, search, scratch
            )
            duplicates = union_all([duplicates, *remaining])
        return materialize(merge_spans(duplicates, ["doc_id", "source_id"]), "passages")


def remove_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig | None = None
) -> DataFrame:
    """Remove the passages found by ``find_duplicate_passages`` from each document's ``text``.

    Also returns ``doc_id``, ``n_words``, ``n_removed``, the merged ``passages``, and
    ``shares_passage``, which is true for source documents too. A null text stays null.
    """
    texts = get_unique_texts(docs)
    duplicates = find_duplicate_passages(texts, search)
    passages = (
        merge_spans(duplicates, ["doc_id"], F.min("source_id").alias("source_id"))
        .select("doc_id", struct("start", "stop", "source_id").alias("passage"))
        .unionByName(
            duplicates.selectExpr("source_id AS doc_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("passage")).alias("passages"))
    )
    return map_chunks(
        texts.join(
            broadcast_if_small(materialize(passages, "passages")), "doc_id", "left"
        ),
        _remove_passage_text,
        "doc_id long, n_words long, n_removed long, shares_passage boolean,"
        f" passages {_PASSAGES_SCHEMA}, text string",
    )


def _pieces(
    portion: pa.RecordBatch, search: PassageSearchConfig
) -> tuple[WordBatch, Columns]:
    """Return the tokenized texts and each piece's document id, index, first word and word count."""
    words = WordBatch.of(pc.utf8_lower(portion["text"]))
    n_runs = np.maximum(words.counts - search.min_words + 1, 0)
    n_pieces = -(-n_runs // search.piece_runs)
    row_idx = np.repeat(np.arange(len(n_runs)), n_pieces)
    piece = concat_ranges(0, n_pieces)
    piece_offsets = piece * search.piece_runs
    return words, {
        "doc_id": portion["doc_id"].to_numpy()[row_idx],
        "piece": piece,
        "first": words.bounds[row_idx] + piece_offsets,
        "size": np.minimum(n_runs[row_idx] - piece_offsets, search.piece_runs)
        + search.min_words
        - 1,
    }


def _compute_window_signatures(
    search: PassageSearchConfig, portion: pa.RecordBatch
) -> Columns:
    words, pieces = _pieces(portion, search)
    lengths = pieces["size"] - search.shingle_words + 1
    shingles = ngram_hashes(words.hashes, search.shingle_words)[
        concat_ranges(pieces["first"], lengths)
    ]
    windows_per_hash = []
    for multiplier in odd_multipliers(search.hashes):
        hashes = shingles * multiplier
        min_idx, starts, stops = compact_windows(hashes, lengths, search.width)
        windows_per_hash.append([hashes[min_idx].view(np.int64), starts, stops])
    signatures, starts, stops = np.hstack(windows_per_hash)
    order = starts.argsort()
    bounds = lengths_to_offsets(lengths)
    signatures = signatures[order]
    starts = starts[order]
    stops = stops[order]
    window_bounds = starts.searchsorted(bounds)
    offsets = np.repeat(bounds[:-1], np.diff(window_bounds))
    windows = build_records(
        _WINDOW_DTYPE,
        key=signatures,
        weight=1,
        start=starts - offsets,
        stop=stops - offsets,
    )
    return {
        "doc_id": pieces["doc_id"],
        "piece": pieces["piece"],
        "entries": pack_records(windows, window_bounds),
    }


def _count(dtype: np.dtype) -> Column:
    """Return an aggregate expression that counts the records packed in ``entries``."""
    return expr(f"zeroifnull(sum(length(entries))) div {dtype.itemsize:d}")


def _estimate_word_count() -> Column:
    """Return an aggregate expression that estimates the total word count of ``text``."""
    return expr(f"zeroifnull(sum(octet_length(text))) div {AVG_BYTES_PER_WORD:d}")


def _find_candidate_pieces(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the ``_select_block_candidates`` output for pieces with a repeated window signature."""
    windows = map_chunks(
        texts, partial(_compute_window_signatures, search), _PACKED_SCHEMA
    )
    n_windows = (
        texts.agg(_estimate_word_count()).first()[0]
        * 2
        * search.hashes
        // (search.width + 1)
    )
    schema = f"{_PACKED_SCHEMA}, sources array<struct<doc_id: long, piece: long>>, suspect {_SPANS_SCHEMA}"
    candidates = map_with_key_totals(
        windows,
        _WINDOW_DTYPE,
        n_windows,
        partial(_select_block_candidates, search),
        schema,
    )
    return candidates.where("length(entries) > 0")


def _select_block_candidates(search: PassageSearchConfig, block: PieceBlock) -> Columns:
    """Return each piece's candidate ``sources`` and its high-collision ``suspect`` runs.

    ``entries`` is filtered to the windows whose signature occurs more than once.
    """
    shared_idx = np.flatnonzero(block.totals["weight"] > 1)
    windows, row_idx, totals = (
        array.take(shared_idx) for array in (block.entries, block.owner, block.totals)
    )
    in_earlier_doc = totals["doc_id"] < block.doc_id[row_idx]
    collides = in_earlier_doc | (totals["piece"] < block.piece[row_idx])
    min_collisions = min(search.enough, search.hashes - search.enough + 1)

    pairs = np.array([row_idx, totals["doc_id"], totals["piece"]])
    order = np.flatnonzero(in_earlier_doc)[np.lexsort(pairs[::-1, in_earlier_doc])]
    pair_ids = np.diff(pairs[:, order], prepend=-1).any(axis=0).cumsum()
    matched_pair_ids, _, _ = find_overlaps_at_depth(
        pair_ids, windows.take(order), search.enough
    )
    rows, doc_id, piece = pairs[
        :, order[pair_ids.searchsorted(np.unique(matched_pair_ids))]
    ]
    return block.columns(
        entries=pack_records(windows, block.bounds(row_idx)),
        sources=_build_struct_list_array(
            block.bounds(rows), doc_id=doc_id, piece=piece
        ),
        suspect=_find_high_collision_runs(
            search, block, shared_idx[collides], min_collisions
        ),
    )


def _find_high_collision_runs(
    search: PassageSearchConfig,
    block: PieceBlock,
    window_idx: np.ndarray,
    min_collisions: int,
) -> pa.Array:
    """Return each piece's spans of runs covered by at least ``min_collisions`` selected windows."""
    rows, starts, stops = find_overlaps_at_depth(
        block.owner[window_idx], block.entries.take(window_idx), min_collisions
    )
    piece_offsets = block.piece[rows] * search.piece_runs
    return _build_struct_list_array(
        block.bounds(rows), start=piece_offsets + starts, stop=piece_offsets + stops
    )


def _build_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    structs = pa.StructArray.from_arrays([*fields.values()], [*fields])
    return pa.ListArray.from_arrays(offsets, structs)


def _split_into_pieces(search: PassageSearchConfig, portion: pa.RecordBatch) -> Columns:
    words, pieces = _pieces(portion, search)
    first = pieces["first"]
    last = pieces["first"] + pieces["size"] - 1
    spans = zip(words.starts[first], words.stops[last], strict=True)
    return {**pieces, "text": [words.data[start:stop] for start, stop in spans]}


def _load_piece_texts(
    doc_ids: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    return map_chunks(
        texts.join(broadcast_if_small(doc_ids), "doc_id", "left_semi"),
        partial(_split_into_pieces, search),
        "doc_id long, piece long, text string",
    )


def _compare_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    search: PassageSearchConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return each piece's ``passages`` found in its sources, and its unresolved suspect runs."""
    candidates = candidates.where("size(suspect) > 0")
    pairs = candidates.select(struct(*PIECE_KEY).alias("own"), inline("sources"))
    doc_ids = scratch.save(
        candidates.select("doc_id").union(pairs.select("doc_id")).distinct()
    )
    pieces = scratch.save(_load_piece_texts(doc_ids.rows, texts, search)).rows
    sources = (
        splittable_join(pairs, pieces, PIECE_KEY)
        .groupBy(*(col("own")[key].alias(key) for key in PIECE_KEY))
        .agg(collect_list(struct("doc_id", "text")).alias("sources"))
    )
    return map_chunks(
        candidates.drop("sources")
        .join(pieces, PIECE_KEY)
        .join(sources, PIECE_KEY, "left"),
        partial(_compare_candidate_chunk, search),
        f"{_PACKED_SCHEMA}, passages {_PASSAGES_SCHEMA}",
    )


def _compare_candidate_chunk(
    search: PassageSearchConfig, portion: pa.RecordBatch
) -> Columns:
    width = search.width
    min_matches = search.needed
    shingle_overlap = search.shingle_words - 1
    sources = portion["sources"].flatten()
    source_ids = sources.field("doc_id").to_pylist()
    hashed_sources = _hash_pieces(sources.field("text"), search)
    source_bounds = _list_offsets(portion["sources"])
    starts, stops = (
        field.to_numpy() for field in portion["suspect"].flatten().flatten()
    )
    split_points = lengths_to_offsets(stops - starts)[
        _list_offsets(portion["suspect"])[1:]
    ]
    suspect_runs = np.split(concat_ranges(starts, stops - starts), split_points)

    passages, run_starts, run_hashes = [], [], []
    for row, (shingles, runs) in enumerate(_hash_pieces(portion["text"], search)):
        piece_offset = portion["piece"][row].as_py() * search.piece_runs
        is_unresolved = np.zeros(len(runs), bool)
        is_unresolved[suspect_runs[row] - piece_offset] = True
        passages.append([])
        for source_idx in range(source_bounds[row], source_bounds[row + 1]):
            source_shingles, source_runs = hashed_sources[source_idx]
            if not _passes_overlap_prefilter(
                shingles, source_shingles, width, min_matches
            ):
                continue
            is_exact_match = fast_isin(runs, source_runs)
            is_unresolved &= ~is_exact_match
            spans = find_similar_spans(
                shingles, source_shingles, is_exact_match, width, min_matches
            )
            passages[-1] += [
                (
                    piece_offset + start,
                    piece_offset + stop + shingle_overlap,
                    source_ids[source_idx],
                )
                for start, stop in zip(*spans, strict=True)
            ]
        run_starts.append(np.flatnonzero(is_unresolved))
        run_hashes.append(runs[is_unresolved].view(np.int64))
    unresolved_runs = build_records(
        _RUN_DTYPE, key=np.concatenate(run_hashes), start=np.concatenate(run_starts)
    )
    return {
        "doc_id": portion["doc_id"],
        "piece": portion["piece"],
        "entries": pack_records(
            unresolved_runs, lengths_to_offsets([*map(len, run_starts)])
        ),
        "passages": passages,
    }


def _hash_pieces(
    piece_texts: pa.Array, search: PassageSearchConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the shingle hashes and run hashes of each piece."""
    words = WordBatch.of(piece_texts)
    shingles = ngram_hashes(words.hashes, search.shingle_words)
    runs = ngram_hashes(shingles, search.width)
    bounds = zip(
        words.bounds[:-1].tolist(), (words.bounds[1:] + 1).tolist(), strict=True
    )
    return [
        (
            shingles[start : end - search.shingle_words],
            runs[start : end - search.min_words],
        )
        for start, end in bounds
    ]


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _passes_overlap_prefilter(
    shingles: np.ndarray, source_shingles: np.ndarray, width: int, min_matches: int
) -> bool:
    """Cheaply check for a possibly similar window using leading hash bits; no false negatives."""
    source_bitmap = np.zeros(1 << 14, bool)
    source_bitmap[(source_shingles >> 50).view(np.int64)] = True
    return flag_dense_windows(
        source_bitmap[(shingles >> 50).view(np.int64)], width, min_matches
    ).any()


def _find_exact_duplicates(compared: Written, search: PassageSearchConfig) -> DataFrame:
    def select_duplicate_runs(block: PieceBlock) -> Columns:
        duplicate_idx = np.flatnonzero(
            block.totals["doc_id"] < block.doc_id[block.owner]
        )
        row_idx = block.owner[duplicate_idx]
        starts = (
            block.piece[row_idx] * search.piece_runs
            + block.entries["start"][duplicate_idx]
        )
        return {
            "doc_id": block.doc_id[row_idx],
            "start": starts,
            "stop": starts + search.min_words,
            "source_id": block.totals["doc_id"][duplicate_idx],
        }

    schema = "doc_id long, start long, stop long, source_id long"
    return map_with_key_totals(
        compared.rows,
        _RUN_DTYPE,
        compared.metrics["entries"],
        select_duplicate_runs,
        schema,
    )


def _find_unresolved_runs(
    compared: DataFrame, duplicates: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each piece's ``removed`` spans and the unresolved ``runs`` not yet fully removed."""
    run_length = search.min_words
    stride = search.piece_runs
    overlapping_pieces = f"sequence(greatest(start - {run_length - 1:d}, 0) div {stride:d}, (stop - 1) div {stride:d})"
    removed = (
        merge_spans(duplicates, ["doc_id"])
        .withColumn("piece", explode(expr(overlapping_pieces)))
        .groupBy(*PIECE_KEY)
        .agg(collect_list(struct("start", "stop")).alias("removed"))
    )
    unresolved = (
        compared.where("length(entries) > 0")
        .drop("passages")
        .join(removed, PIECE_KEY, "left")
    )
    return map_chunks(
        unresolved.withColumn("removed", coalesce("removed", F.array())),
        partial(_filter_nonempty_runs, search),
        f"doc_id long, piece long, runs binary, removed {_SPANS_SCHEMA}",
    ).where("length(runs) > 0")


def _filter_nonempty_runs(
    search: PassageSearchConfig, portion: pa.RecordBatch
) -> Columns:
    remaining_runs = []
    for row in portion.to_pylist():
        runs = np.frombuffer(row["entries"], _RUN_DTYPE)["start"]
        piece_offset = row["piece"] * search.piece_runs
        for span in row["removed"]:
            first = span["start"] - piece_offset
            last = span["stop"] - piece_offset - search.min_words
            runs = runs[(runs < first) | (runs > last)]
        remaining_runs.append(runs.tobytes())
    return {
        **{name: portion[name] for name in (*PIECE_KEY, "removed")},
        "runs": remaining_runs,
    }


def _find_matching_pieces(
    unresolved_runs: DataFrame,
    windows: Written,
    texts: DataFrame,
    search: PassageSearchConfig,
    scratch: Scratch,
) -> Written:
    """Return the pieces with ``agreeing`` runs, which share enough signatures with unresolved runs."""

    def select_matching_runs(block: PieceBlock) -> Columns:
        window_idx = np.flatnonzero(block.totals["weight"])
        return block.columns(
            agreeing=_find_high_collision_runs(search, block, window_idx, search.enough)
        )

    windows_with_runs = windows.rows.select(*PIECE_KEY, "entries").join(
        broadcast_if_small(unresolved_runs.drop("removed")), PIECE_KEY, "left"
    )
    matches = map_with_key_totals(
        map_chunks(windows_with_runs, _mask_resolved_windows, _PACKED_SCHEMA),
        _WINDOW_DTYPE,
        windows.metrics["entries"],
        select_matching_runs,
        f"doc_id long, piece long, agreeing {_SPANS_SCHEMA}",
    )
    matches = scratch.save(matches.where("size(agreeing) > 0")).rows
    pieces = _load_piece_texts(matches.select("doc_id"), texts, search)
    return scratch.save(
        pieces.join(broadcast_if_small(matches), PIECE_KEY),
        words=_estimate_word_count(),
    )


def _mask_resolved_windows(portion: pa.RecordBatch) -> Columns:
    """Zero the weight of every window in which no unresolved run starts."""
    windows, window_rows = unpack_records(portion["entries"], _WINDOW_DTYPE)
    runs, run_rows = unpack_records(portion["runs"].fill_null(b""), _RUN_DTYPE["start"])
    run_positions, windows = run_rows * MAX_TOKENS + runs, windows.copy()
    run_bounds = [
        run_positions.searchsorted(window_rows * MAX_TOKENS + windows[field])
        for field in ("start", "stop")
    ]
    windows["weight"] = np.less(*run_bounds)
    entries = pack_records(
        windows,
        lengths_to_offsets(np.bincount(window_rows, minlength=portion.num_rows)),
    )
    return {"doc_id": portion["doc_id"], "piece": portion["piece"], "entries": entries}


def _find_remaining_duplicates(
    unresolved_runs: DataFrame,
    matching_pieces: Written,
    search: PassageSearchConfig,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield, batch by batch, the passages that unresolved runs share with earlier matching pieces."""
    schema = f"{_PACKED_SCHEMA}, text string, runs binary, removed {_SPANS_SCHEMA}, probes array<long>"

    def save_probes(pending: DataFrame, batch: int) -> Written:
        return scratch.save(
            map_chunks(
                pending, partial(_select_batch_probes, search, batch), schema
            ).where("size(probes) > 0"),
            unfinished=count_if(length("runs") > 0),
        )

    shingles = map_chunks(
        matching_pieces.rows, partial(_extract_run_shingles, search), _PACKED_SCHEMA
    )
    shared = map_with_key_totals(
        shingles,
        _SHINGLE_DTYPE,
        matching_pieces.metrics["words"],
        _filter_shared_shingles,
        _PACKED_SCHEMA,
    )
    shared = scratch.save(
        shared.where("length(entries) > 0"), entries=_count(_SHINGLE_DTYPE)
    )
    pieces, batch = matching_pieces.rows.drop("agreeing"), INITIAL_BATCH_SIZE
    probes = save_probes(
        unresolved_runs.join(shared.rows, PIECE_KEY).join(pieces, PIECE_KEY), batch
    )
    if not probes.row_count:
        return
    index = scratch.save(_filter_probe_shingles(shared, probes.rows)).rows
    source_keys = broadcast_if_small(index.select(*PIECE_KEY))
    sources = scratch.save(pieces.join(source_keys, PIECE_KEY, "left_semi")).rows
    while probes.row_count:
        postings = _select_batch_postings(index, batch)
        duplicates = scratch.save(
            _find_duplicates_by_probes(probes.rows, postings, sources, search)
        ).rows
        yield duplicates.drop("piece")
        if not probes.metrics["unfinished"]:
            return
        spans = duplicates.groupBy(*PIECE_KEY).agg(
            collect_set(struct("start", "stop")).alias("found")
        )
        pending = (
            probes.rows.where("length(runs) > 0")
            .join(spans, PIECE_KEY, "left")
            .withColumn("removed", array_union("removed", coalesce("found", F.array())))
            .drop("found", "probes")
        )
        batch *= BATCH_GROWTH_FACTOR
        probes = save_probes(pending, batch)


def _extract_run_shingles(
    search: PassageSearchConfig, portion: pa.RecordBatch
) -> Columns:
    """Return each piece's sorted, distinct shingles in and around its ``agreeing`` runs."""
    # Add a margin: matching runs may barely overlap, and a probe may lie just outside its run.
    margin = search.width + 4 * (search.width - search.needed)
    starts, stops = (
        field.to_pylist() for field in portion["agreeing"].flatten().flatten()
    )
    bounds = _list_offsets(portion["agreeing"])
    distinct_shingles = []
    for row, shingles in enumerate(
        WordBatch.of(portion["text"]).shingles(search.shingle_words)
    ):
        piece_offset = portion["piece"][row].as_py() * search.piece_runs
        is_near_run = np.zeros(len(shingles), bool)
        for span_idx in range(bounds[row], bounds[row + 1]):
            start = starts[span_idx] - piece_offset
            stop = stops[span_idx] - piece_offset + search.width - 1
            is_near_run[max(start - margin, 0) : stop + margin] = True
        sorted_shingles = np.sort(shingles[is_near_run].view(np.int64))
        distinct_shingles.append(
            sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        )
    records = build_records(
        _SHINGLE_DTYPE, key=np.concatenate(distinct_shingles), weight=1
    )
    entries = pack_records(records, lengths_to_offsets([*map(len, distinct_shingles)]))
    return {"doc_id": portion["doc_id"], "piece": portion["piece"], "entries": entries}


def _filter_shared_shingles(block: PieceBlock) -> Columns:
    """Keep the shingles that occur in multiple pieces, with the piece count in ``holders``."""
    shared_idx = np.flatnonzero(block.totals["weight"] > 1)
    records, row_idx, totals = (
        array.take(shared_idx) for array in (block.entries, block.owner, block.totals)
    )
    seen_before = totals["doc_id"] < block.doc_id[row_idx]
    records = build_records(
        _SHINGLE_DTYPE,
        key=records["key"],
        seen_before=seen_before,
        holders=totals["weight"],
    )
    return block.columns(entries=pack_records(records, block.bounds(row_idx)))


def _filter_probe_shingles(shared: Written, probes: DataFrame) -> DataFrame:
    """Return each piece's ``shingles`` that may be used as probes in this or a later batch."""

    def select_requested_shingles(block: PieceBlock) -> Columns:
        requested_idx = np.flatnonzero(
            (block.totals["weight"] > 0) & ~block.entries["weight"]
        )
        fields = {
            name: block.entries[name][requested_idx]
            for name in ("key", "seen_before", "holders")
        }
        return block.columns(
            shingles=_build_struct_list_array(
                block.bounds(block.owner[requested_idx]), **fields
            )
        )

    return map_with_key_totals(
        shared.rows.unionByName(probes.select(*PIECE_KEY, "entries")),
        _SHINGLE_DTYPE,
        shared.metrics["entries"],
        select_requested_shingles,
        "doc_id long, piece long,"
        " shingles array<struct<key: long, seen_before: boolean, holders: long>>",
    ).where("size(shingles) > 0")


def _select_batch_postings(index: DataFrame, batch: int) -> DataFrame:
    """Return the postings whose rank is below ``batch``.

    The rank is 0 in a shingle's first document and a hash-based value in [0, ``holders``) elsewhere.
    """
    hash_rank = floor(
        pmod(xxhash64(*PIECE_KEY), lit(1 << 32)) / (1 << 32) * col("holders")
    )
    return (
        index.select(*PIECE_KEY, inline("shingles"))
        .where(when(col("seen_before"), hash_rank).otherwise(0) < batch)
        .select(col("key").alias("shingle"), *PIECE_KEY)
    )


def _select_batch_probes(
    search: PassageSearchConfig, batch: int, portion: pa.RecordBatch
) -> Columns:
    """Return each piece with its ``probes`` and the ``runs`` that this batch cannot finish.

    ``entries`` is filtered to the probes and the shingles near those runs, each with weight 1.
    """
    width, min_matches = search.width, search.needed
    margin = max_probe_distance(width, min_matches)
    shared, row_idx = unpack_records(portion["entries"], _SHINGLE_DTYPE)
    seen_idx = np.flatnonzero(shared["seen_before"])
    keys = shared["key"][seen_idx]
    counts = shared["holders"][seen_idx]
    key_bounds = row_idx[seen_idx].searchsorted(np.arange(portion.num_rows + 1))
    is_requested = np.zeros(len(keys), bool)
    probes = [[]] * portion.num_rows
    unfinished_runs = [b""] * portion.num_rows
    pieces = portion.select(["piece", "runs", "removed"]).to_pylist()
    for row, shingles in enumerate(
        WordBatch.of(portion["text"]).shingles(search.shingle_words)
    ):
        start, stop = key_bounds[row : row + 2]
        if start == stop:
            continue
        shingles = shingles.view(np.int64)
        piece_offset = pieces[row]["piece"] * search.piece_runs
        key_idx = np.minimum(start + keys[start:stop].searchsorted(shingles), stop - 1)
        frequencies = np.where(keys[key_idx] == shingles, counts[key_idx], 0)
        keep_mask = np.ones(len(shingles) + search.shingle_words - 1, bool)
        for span in pieces[row]["removed"]:
            keep_mask[
                max(span["start"] - piece_offset, 0) : span["stop"] - piece_offset
            ] = False
        runs = np.frombuffer(pieces[row]["runs"], _RUN_DTYPE["start"]).astype(np.int64)
        if not len(
            runs := prefilter_runs(frequencies, keep_mask, runs, width, min_matches)
        ):
            continue
        probe_positions, max_frequencies = choose_probes(
            frequencies, keep_mask, runs, width, min_matches
        )
        runs = runs[max_frequencies > batch]
        probe_mask = np.zeros(len(shingles), bool)
        probe_mask[probe_positions] = True
        for run in runs.tolist():
            probe_mask[max(run - margin, 0) : run + width + margin] = True
        is_requested[key_idx[probe_mask & (frequencies > 0)]] = True
        probes[row], unfinished_runs[row] = (
            np.unique(shingles[probe_positions]),
            runs.astype(_RUN_DTYPE["start"]).tobytes(),
        )
    entries = build_records(
        _SHINGLE_DTYPE,
        key=keys[is_requested],
        weight=1,
        seen_before=1,
        holders=counts[is_requested],
    )
    return {
        **{name: portion[name] for name in (*PIECE_KEY, "text", "removed")},
        "entries": pack_records(entries, lengths_to_offsets(is_requested)[key_bounds]),
        "runs": unfinished_runs,
        "probes": probes,
    }


def _find_duplicates_by_probes(
    probes: DataFrame,
    postings: DataFrame,
    pieces: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return the passages each piece shares with earlier documents that contain its probes."""
    source_renames = {
        "doc_id": "source_id",
        "piece": "source_piece",
        "text": "source_text",
    }
    source_key = ["source_id", "source_piece"]
    pairs = splittable_join(
        probes.select(*PIECE_KEY, explode("probes").alias("shingle")),
        postings.withColumnsRenamed(source_renames),
        ["shingle"],
        condition=expr("source_id < doc_id"),
    )
    pairs = pairs.select(*PIECE_KEY, *source_key).distinct()
    pairs = splittable_join(pairs, probes.select(*PIECE_KEY, "text"), PIECE_KEY)
    return map_chunks(
        splittable_join(pairs, pieces.withColumnsRenamed(source_renames), source_key),
        partial(_compare_pairs, search),
        f"doc_id long, piece long, passages {_PASSAGES_SCHEMA}",
    ).select(*PIECE_KEY, inline("passages"))


def _compare_pairs(search: PassageSearchConfig, portion: pa.RecordBatch) -> Columns:
    width = search.width
    shingle_overlap = search.shingle_words - 1
    hashed_pieces, hashed_sources = (
        _hash_pieces(portion[name], search) for name in ("text", "source_text")
    )
    piece_offsets = portion["piece"].to_numpy() * search.piece_runs
    source_ids = portion["source_id"].to_pylist()
    passages = []
    pairs = zip(hashed_pieces, hashed_sources, piece_offsets, source_ids, strict=True)
    for (
        (shingles, runs),
        (source_shingles, source_runs),
        piece_offset,
        source_id,
    ) in pairs:
        is_exact_match = fast_isin(runs, source_runs)
        starts, stops = find_similar_spans(
            shingles, source_shingles, is_exact_match, width, search.needed
        )
        spans = zip(
            piece_offset + starts, piece_offset + stops + shingle_overlap, strict=True
        )
        passages.append([(start, stop, source_id) for start, stop in spans])
    return {
        "doc_id": portion["doc_id"],
        "piece": portion["piece"],
        "passages": passages,
    }


def _remove_passage_text(portion: pa.RecordBatch) -> Columns:
    """Remove each passage up to the start of the next word, including trailing punctuation."""
    words = WordBatch.of(portion["text"])
    texts = portion["text"].cast(pa.large_binary()).to_pylist()
    passages = [spans or [] for spans in portion["passages"].to_pylist()]
    for row in (row for row, spans in enumerate(passages) if spans):
        word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        byte_offsets = np.append(word_starts - words.text_starts[row], len(texts[row]))
        keep_starts = [0, *(byte_offsets[passage["stop"]] for passage in passages[row])]
        keep_stops = [
            *(byte_offsets[passage["start"]] for passage in passages[row]),
            None,
        ]
        texts[row] = b"".join(
            texts[row][a:b] for a, b in zip(keep_starts, keep_stops, strict=True)
        )
    return {
        "doc_id": portion["doc_id"],
        "n_words": words.counts,
        "n_removed": [
            sum(span["stop"] - span["start"] for span in spans) for spans in passages
        ],
        "shares_passage": portion["passages"].is_valid(),
        "passages": passages,
        "text": texts,
    }
