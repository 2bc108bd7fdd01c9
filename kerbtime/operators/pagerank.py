"""Weighted PageRank, iterated to convergence.

Scores are proportional to the solution of ``mass = 1 + damping * received mass``. Teleportation
and dangling nodes both contribute equally to every node, so they only scale that solution and no
iteration needs a global sum. The maximum change in an iteration bounds the relative error of
every score.

The linear system is stored as a table of terms: a node's mass is the sum of
``base + share * mass of source`` over its rows. One of those rows is a self-loop, and only that
row has a non-zero base. Most stops have just one or two incoming edges, and inlining their short
equations lets each iteration propagate mass across several stops, reaching the same solution in
far fewer iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    row_number,
    size,
    struct,
)

from kerbtime.operators.joins import splittable_join
from kerbtime.sinks.scratch import Scratch, materialize

CHECKPOINT_INTERVAL = 10
SUBSTITUTION_ROUNDS = 3
# Inline only equations with at most this many terms, to avoid a cross product of hub neighbours.
MAX_INLINE_TERMS = 5

# Aggregate expression for the factor by which a node's self-loop amplifies its mass.
_SELF_LOOP_FACTOR_EXPR = "1 / (1 - sum(share) FILTER (WHERE source = node))"


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with ``source``, ``target`` and ``weight``."""
    with Scratch(nodes_df.sparkSession, "pagerank") as scratch:
        terms_df = scratch.save(_build_equations(nodes_df, edges_df, damping)).rows
        for _ in range(SUBSTITUTION_ROUNDS):
            terms_df = scratch.save(_inline_short_equations(terms_df)).rows
        masses_df = terms_df.where("node = source").select(
            "node", lit(1 / (1 - damping)).alias("mass")
        )
        while True:
            for _ in range(CHECKPOINT_INTERVAL):
                masses_df = _run_iteration(masses_df, terms_df)
            checkpoint = scratch.save(
                masses_df, change=F.max("change"), total=F.sum("mass")
            )
            masses_df = checkpoint.rows
            if not checkpoint.row_count or checkpoint.metrics["change"] <= tolerance:
                score = col("mass") / lit(checkpoint.metrics["total"])
                return materialize(
                    masses_df.select("node", score.alias("score")), "scores"
                )


def _build_equations(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float
) -> DataFrame:
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    coefficient = damping * col("weight") / col("outgoing")
    self_terms_df = nodes_df.selectExpr(
        "node", "node AS source", "0D AS share", "1D AS base"
    )
    weighted_edges_df = splittable_join(edges_df, out_weights_df, ["source"])
    return _sum_terms(
        self_terms_df.union(
            weighted_edges_df.select("target", "source", coefficient, lit(0.0))
        )
    )


def _inline_short_equations(terms_df: DataFrame) -> DataFrame:
    """Return an equivalent system with short equations substituted into other nodes' equations."""
    term_number = row_number().over(Window.partitionBy("node").orderBy("source"))
    short_equations_df = (
        terms_df.withColumn("nth", term_number)
        .where(col("nth") <= MAX_INLINE_TERMS + 1)
        .groupBy("node")
        .agg(
            collect_list(struct("source", "share", "base")).alias("terms"),
            expr(_SELF_LOOP_FACTOR_EXPR).alias("echo"),
        )
        .where(size("terms") <= MAX_INLINE_TERMS)
        .withColumnRenamed("node", "source")
    )
    joined_df = splittable_join(
        terms_df, short_equations_df, ["source"], "left", expr("source != node")
    )
    return _sum_terms(
        joined_df.withColumn("term", explode_outer("terms")).selectExpr(
            "node",
            "if(term.source = source, node, ifnull(term.source, source)) AS source",
            "if(term.source = source, 0, share * ifnull(echo * term.share, 1)) AS share",
            "ifnull(share * echo * term.base, base) AS base",
        )
    )


def _sum_terms(terms_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("share", "base")]
    return terms_df.groupBy("node", "source").agg(*sum_exprs)


def _run_iteration(masses_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    new_mass_expr = (
        f"{_SELF_LOOP_FACTOR_EXPR} * sum(if(source = node, base, share * old))"
    )
    change_expr = f"abs({new_mass_expr} - max(old) FILTER (WHERE source = node))"
    return (
        splittable_join(
            terms_df, masses_df.selectExpr("node AS source", "mass AS old"), ["source"]
        )
        .groupBy("node")
        .agg(expr(f"{new_mass_expr} AS mass"), expr(f"{change_expr} AS change"))
    )
