"""Near-duplicate document clustering using Order MinHash and banded alignment.

Two texts are linked if their sketches share an LSH band and the fraction of matches in an alignment
of their shingles meets the threshold. For texts in the same order that fraction is the Jaccard
similarity; for reordered texts it is lower. A cluster is a connected component of these links.

A skewed bucket may hold a third of the corpus, so its pairs are never all materialized. Exact
duplicates are collapsed first. Each text is then verified against only its top two candidates,
which connects nearly all of each cluster. A final pass finds every remaining link: it verifies each
pair in a bucket that still spans two clusters, unless exact bounds on shingle overlap rule it out.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from kerbtime.llm.alignment import meets_alignment_threshold, min_required_matches
from kerbtime.llm.arrays import lengths_to_offsets, iter_chunk_slices, concat_ranges
from kerbtime.llm.corpus import deduplicate_by_id, get_unique_texts, exclude_doc_ids
from kerbtime.llm.linking import label_components, renamed
from kerbtime.llm.order_minhash import (
    OrderMinHash,
    label_occurrences,
    difference_lower_bounds,
    parity_bitmap,
)
from kerbtime.llm.tasks import (
    Columns,
    low_footprint_execution,
    map_partitions,
    map_chunks,
)
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.sinks.scratch import (
    materialize,
    new_scratch_path,
    temporary_tables,
    write_table,
)

# Approximate number of bucket members a task compares at a time: per block in the first pass, and
# from each of two blocks in the final pass.
SAMPLED_BUCKET_MEMBERS = 64
BLOCK_MEMBERS = 256
PAIR_BATCH_SIZE = 1 << 18

# Parallel arrays holding the two document ids of each pair and an upper bound on its similarity.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def cluster_near_duplicates(
    docs: DataFrame, sketch: OrderMinHash | None = None
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (its cluster's minimum id) and ``class_size`` per document.

    A text shorter than a shingle matches only texts with the same words, and a text with no words
    matches only identical text; null counts as empty. Rows with a null id are dropped, and for
    duplicate ids the maximum text is used. Texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    spark = docs.sparkSession
    sketch = sketch or OrderMinHash()
    texts = get_unique_texts(docs)
    output_path = new_scratch_path(spark, "classes")
    with low_footprint_execution(spark), temporary_tables(spark, "near-duplicates"):
        schema = "doc_id long, digest binary, keys array<long>"
        sketches = materialize(
            map_chunks(texts, partial(_compute_sketches, sketch), schema), "sketches"
        )
        digest_groups = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("copies")
        )
        clustered = renamed(
            digest_groups, ["class_id"], _cluster_texts(texts, sketches, sketch)
        )
        cluster_sizes = clustered.groupBy("class_id").agg(
            F.sum("copies").alias("class_size")
        )
        with_sizes = splittable_join(clustered, cluster_sizes, ["class_id"])
        result = splittable_join(
            sketches.select("doc_id", "digest"), with_sizes, ["digest"]
        )
        return write_table(
            result.select("doc_id", "class_id", "class_size"), output_path
        ).rows


def drop_near_duplicates(
    docs: DataFrame, sketch: OrderMinHash | None = None
) -> DataFrame:
    """Keep the lowest-id row of each cluster found by ``cluster_near_duplicates``, unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs, cluster_near_duplicates(docs, sketch).where("doc_id != class_id")
    )


def _cluster_texts(
    texts: DataFrame, sketches: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Map the minimum id of each linked text (``node``) to its cluster id (``leader``)."""
    members = materialize(_find_colliding_buckets(sketches), "members")
    ids = materialize(members.select("doc_id").distinct(), "ids")
    profiles = map_chunks(
        texts.join(broadcast_if_small(ids), "doc_id"),
        partial(_compute_profiles, sketch),
        "doc_id long, text string, size long, bitmap binary",
    )
    profiles = materialize(profiles, "profiles")
    initial_edges = _verified(
        _promising_pairs(members, profiles, sketch), profiles, sketch
    )
    components = label_components(initial_edges)

    clustered = renamed(
        members.withColumn("class_id", col("doc_id")), ["class_id"], components
    )
    unresolved = materialize(_find_unresolved_buckets(clustered), "contested")
    candidates = _filter_by_shared_shingles(
        profiles.join(unresolved, "doc_id", "left_semi"), sketch
    )
    candidates = broadcast_if_small(materialize(candidates, "linkable"))
    remaining_edges = _verified(
        _find_remaining_pairs(unresolved, candidates, sketch), profiles, sketch
    )
    return label_components(remaining_edges.union(components))


def _compute_sketches(sketch: OrderMinHash, portion: pa.RecordBatch) -> Columns:
    shingles = sketch.shingles(portion["text"])
    digests = [
        xxh3_128_digest(
            doc_shingles.tobytes()
            if len(doc_shingles)
            else (text.as_py() or "").encode()
        )
        for doc_shingles, text in zip(shingles, portion["text"], strict=True)
    ]
    return {
        "doc_id": portion["doc_id"],
        "digest": digests,
        "keys": sketch.band_keys(shingles),
    }


def _compute_profiles(sketch: OrderMinHash, portion: pa.RecordBatch) -> Columns:
    shingles = sketch.shingles(portion["text"])
    return {
        "doc_id": portion["doc_id"],
        "text": portion["text"],
        "size": [len(doc_shingles) for doc_shingles in shingles],
        "bitmap": [
            parity_bitmap(label_occurrences(doc_shingles)) for doc_shingles in shingles
        ],
    }


def _find_colliding_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``n_members`` for buckets where distinct texts collide."""
    members = (
        sketches.groupBy("digest", "keys")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(explode("keys").alias("bucket"), "doc_id")
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("n_members"))
    return splittable_join(members, bucket_sizes.where("n_members > 1"), ["bucket"])


def _promising_pairs(
    members: DataFrame, profiles: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Pair each text with two candidates from its blocks: highest similarity bound and lowest id.

    Each bucket is hashed into blocks differently, so the pairs spread across a large cluster.
    """
    block = pmod(
        xxhash64("doc_id", "bucket"), ceil(col("n_members") / SAMPLED_BUCKET_MEMBERS)
    )
    tiled = members.join(profiles.drop("text"), "doc_id").withColumn("tile", block)
    tiled = tiled.selectExpr(
        "*", "doc_id AS class_id", "doc_id AS side", "size AS shared"
    )
    candidate_ids = array(F.max(struct("bound", "b"))["b"], F.min("b"))
    return (
        _pairs_in_tiles(tiled, sketch.threshold, _select_best_and_earliest_pairs)
        .groupBy("a")
        .agg(explode(candidate_ids).alias("b"))
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with each bucket's largest cluster and counts."""
    cluster_counts = members.groupBy("bucket", "class_id").count()
    bucket_stats = cluster_counts.groupBy("bucket").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("main_class"),
        F.max("count").alias("n_main"),
        (F.sum("count") - F.max("count")).alias("n_others"),
    )
    rows = members.select("bucket", "doc_id", "class_id")
    return splittable_join(rows, bucket_stats.where("n_others > 0"), ["bucket"])


def _filter_by_shared_shingles(profiles: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Keep texts with enough ``shared`` shingles (those found in any other text) to be linked.

    This prunes buckets whose texts have only a passage of boilerplate in common.
    """
    texts = profiles.select("doc_id", "text")
    shingle_owners = map_chunks(
        texts, partial(_extract_shingle_owners, sketch), "shingle long, doc_id long"
    )
    unshared_counts = (
        shingle_owners.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    n_shared = col("size") - coalesce("unshared", lit(0))
    return (
        profiles.join(unshared_counts, "doc_id", "left")
        .select("doc_id", "size", "bitmap", n_shared.alias("shared"))
        .where(
            col("shared")
            >= min_required_matches(col("size") + col("shared"), sketch.threshold)
        )
    )


def _extract_shingle_owners(sketch: OrderMinHash, portion: pa.RecordBatch) -> Columns:
    """Return the batch's distinct labelled shingles, each with its ``doc_id`` or null if shared."""
    labelled = [
        label_occurrences(doc_shingles)
        for doc_shingles in sketch.shingles(portion["text"])
    ]
    doc_ids = np.repeat(
        portion["doc_id"].to_numpy(), [len(doc_shingles) for doc_shingles in labelled]
    )
    shingles, first_indices, counts = np.unique(
        np.concatenate(labelled), return_index=True, return_counts=True
    )
    return {
        "shingle": shingles.view(np.int64),
        "doc_id": pa.array(doc_ids[first_indices], mask=counts > 1),
    }


def _find_remaining_pairs(
    unresolved: DataFrame, candidates: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Return all cross-cluster pairs within a bucket that no bound rules out.

    Members with too few shared shingles to match even the bucket's shortest text are dropped. Of
    the rest, those outside the largest cluster go to the first blocks and those inside it to the
    later ones. A tile is a pair of blocks, at least one of which is from the first group.
    """
    members = unresolved.join(candidates, "doc_id")
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("shortest"))
    can_match = col("shared") >= min_required_matches(
        expr("size + shortest"), sketch.threshold
    )
    members = splittable_join(members, min_sizes, ["bucket"], condition=can_match)

    n_other_blocks, n_main_blocks = (
        ceil(col(count_col) / BLOCK_MEMBERS) for count_col in ("n_others", "n_main")
    )
    is_main = col("class_id") == col("main_class")
    id_hash = xxhash64("doc_id")
    block = when(is_main, n_other_blocks + pmod(id_hash, n_main_blocks)).otherwise(
        pmod(id_hash, n_other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    tiled = (
        _find_unresolved_buckets(
            materialize(members.select("bucket", "doc_id", "class_id"), "reachable")
        )
        .join(candidates, "doc_id")
        .select("*", block.alias("block"), explode(paired_blocks).alias("partner"))
        .withColumn("tile", sort_array(array("block", "partner")))
        .withColumn("side", expr("if(block = partner, doc_id, block)"))
    )
    return _pairs_in_tiles(tiled, sketch.threshold, lambda pairs: pairs)


def _pairs_in_tiles(
    members: DataFrame, threshold: float, choose: Callable[[Pairs], Pairs]
) -> DataFrame:
    """Generate candidate pairs per ``bucket`` and ``tile``, keeping those ``choose`` selects."""
    member = struct("doc_id", "class_id", "side", "size", "shared", "bitmap")
    tiles = members.groupBy("bucket", "tile").agg(collect_list(member).alias("members"))

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tile_sizes = batch["members"].value_lengths().to_numpy()
            for chunk in iter_chunk_slices(
                lengths_to_offsets(tile_sizes**2), PAIR_BATCH_SIZE
            ):
                a, b, bound = choose(
                    _generate_candidate_pairs(batch["members"][chunk], threshold)
                )
                yield {"a": a, "b": b, "bound": bound}

    return map_partitions(
        tiles.select("members"), generate_pairs, "a long, b long, bound double"
    )


def _generate_candidate_pairs(tiles: pa.ListArray, threshold: float) -> Pairs:
    """Return each tile's pairs that differ in cluster and ``side`` and may meet the threshold."""
    members = tiles.flatten()
    lengths = tiles.value_lengths().to_numpy()
    doc_id, class_id, side, size, shared = (
        members.field(name).to_numpy()
        for name in ("doc_id", "class_id", "side", "size", "shared")
    )
    indices = np.arange(len(members))
    n_following = np.repeat(np.cumsum(lengths), lengths) - indices - 1
    a = np.repeat(indices, n_following)
    b = concat_ranges(indices + 1, n_following)
    total_size = size[a] + size[b]
    max_overlap = np.minimum(shared[a], shared[b])
    is_eligible = (class_id[a] != class_id[b]) & (side[a] != side[b])
    mask = is_eligible & (max_overlap >= min_required_matches(total_size, threshold))
    a = a[mask]
    b = b[mask]
    total_size = total_size[mask]

    max_overlap = (
        total_size - difference_lower_bounds(members.field("bitmap").to_pylist(), a, b)
    ) / 2
    mask = max_overlap >= min_required_matches(total_size, threshold)
    return (
        doc_id[a[mask]],
        doc_id[b[mask]],
        (max_overlap / (total_size - max_overlap))[mask],
    )


def _select_best_and_earliest_pairs(pairs: Pairs) -> Pairs:
    a, b, bound = pairs
    a, b, bound = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(bound, 2)
    sort_orders = np.lexsort((-b, -bound, a)), np.lexsort((b, a))
    selected = np.union1d(
        *(order[np.unique(a[order], return_index=True)[1]] for order in sort_orders)
    )
    return a[selected], b[selected], bound[selected]


def _verified(pairs: DataFrame, profiles: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose texts meet the alignment threshold."""
    pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    for id_col in "ab":
        texts = profiles.select(
            col("doc_id").alias(id_col), col("text").alias(f"text_{id_col}")
        )
        pairs = splittable_join(pairs, texts, [id_col])

    def verify_batch(portion: pa.RecordBatch) -> Columns:
        shingle_pairs = zip(
            *(sketch.shingles(portion[f"text_{id_col}"]) for id_col in "ab"),
            strict=True,
        )
        is_match = [
            meets_alignment_threshold(left.tolist(), right.tolist(), sketch.threshold)
            for left, right in shingle_pairs
        ]
        return {id_col: portion[id_col].filter(is_match) for id_col in "ab"}

    return map_chunks(pairs, verify_batch, "a long, b long")
