"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each node
picks the lowest-hash node among itself and its neighbours as its representative, then follows the
representative pointers for a few more hops. Each round shrinks any graph by a constant factor on
average, so the number of rounds is logarithmic regardless of graph diameter, and the total cost
is a small multiple of the first round's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from kerbtime.operators.joins import splittable_join
from kerbtime.sinks.scratch import Scratch, materialize

MAX_HOPS = 4


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component`` (the component's minimum node) and ``component_size`` to each ``node``.

    ``edges_df`` has columns ``a`` and ``b``. Edge direction and duplicate edges are ignored.
    """
    with Scratch(nodes_df.sparkSession, "components") as scratch:
        contractions = []
        remaining_edges = scratch.save(_normalize_edges(edges_df))
        while remaining_edges.row_count:
            one_hop_df = scratch.save(
                _pick_representatives(remaining_edges.rows, seed=len(contractions))
            ).rows
            mapping_df = one_hop_df
            for _ in range(MAX_HOPS - 1):
                mapping_df = _replace_with_representatives(
                    mapping_df, "leader", one_hop_df
                )
            mapping_df = scratch.save(mapping_df).rows
            contractions.append(mapping_df)
            contracted_df = _replace_with_representatives(
                _replace_with_representatives(remaining_edges.rows, "a", mapping_df),
                "b",
                mapping_df,
            )
            remaining_edges = scratch.save(_normalize_edges(contracted_df))

        labelled_df = nodes_df.withColumn("label", col("node"))
        if contractions:
            # Compose the mappings from smallest to largest so that each is joined only once.
            final_mapping_df = contractions.pop()
            for mapping_df in reversed(contractions):
                final_mapping_df = _replace_with_representatives(
                    mapping_df, "leader", final_mapping_df
                )
            labelled_df = _replace_with_representatives(
                labelled_df, "label", final_mapping_df
            )
        labelled_df = materialize(labelled_df, "components")

    components_df = labelled_df.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return splittable_join(labelled_df, components_df, ["label"]).drop("label")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    undirected_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return undirected_df.where(col("a") != col("b")).distinct()


def _pick_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    ranks = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("id"))
        for endpoint in "ab"
    ]
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"), least(*ranks).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )


def _replace_with_representatives(
    df: DataFrame, column: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    joined_df = splittable_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
