"""Iterative graph algorithms, implemented as joins and run to convergence.

Intermediate state is checkpointed to the shared folder, which truncates lineage and limits
recomputation after executor loss to the latest iterations. Edges have the columns ``origin`` and
``dest``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from flightmill.functions.arithmetic import total
from flightmill.operators.execution import materialize
from flightmill.operators.joins import broadcast_if_small

# Under-relaxation factor: the fraction of each score update that is applied. Full updates oscillate
# between hubs and spokes, which can take twice as long to converge.
STEP_SIZE = 0.85
STEPS_PER_CHECK = 8


def shortest_path_lengths(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return the minimum ``hops`` between all connected nodes, per value of ``graph_keys``.

    Runs a breadth-first search from all nodes at once. The origins that have reached a node are
    tracked in a bitset of 64-bit words, so each iteration processes one row per node and word. The
    bitsets are expanded into node pairs only at the end.
    """
    distinct_edges = materialize(edges.select(*graph_keys, "origin", "dest").distinct())
    out_edges = broadcast_if_small(distinct_edges.withColumnRenamed("origin", "node"))
    origin_index = row_number().over(Window.partitionBy(*graph_keys).orderBy("origin"))
    origins = materialize(
        distinct_edges.select(*graph_keys, "origin")
        .distinct()
        .withColumn("number", origin_index)
        .selectExpr(
            "* EXCEPT (number)", "number DIV 64 AS word", "1L << (number % 64) AS bit"
        )
    )

    state = origins.selectExpr(
        *graph_keys, "origin AS node", "word", "bit AS seen", "bit AS fresh"
    )
    frontiers = []
    while True:
        frontier_edges = state.filter("fresh <> 0").join(
            out_edges, [*graph_keys, "node"]
        )
        messages = frontier_edges.selectExpr(
            *graph_keys, "dest AS node", "word", "0L AS seen", "fresh"
        )
        visited_bits = bit_or("seen")
        incoming_bits = bit_or("fresh")
        state = materialize(
            state.unionByName(messages)
            .groupBy(*graph_keys, "node", "word")
            .agg(
                visited_bits.bitwiseOR(incoming_bits).alias("seen"),
                incoming_bits.bitwiseAND(bitwise_not(visited_bits)).alias("fresh"),
            )
        )
        frontiers.append(
            state.filter("fresh <> 0").withColumn("hops", lit(len(frontiers) + 1))
        )
        if frontiers[-1].isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, frontiers)
        .join(broadcast_if_small(origins), [*graph_keys, "word"])
        .filter("fresh & bit <> 0")
        .select(*graph_keys, "origin", col("node").alias("dest"), "hops")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return the ``out_weight`` and PageRank ``score`` of each ``node``; edges need a ``weight``.

    Scores sum to 1, and dangling nodes distribute theirs evenly across all nodes. Together with
    teleportation, this gives every node the same base score, to which the solution is proportional.
    The iterations therefore use a base of 1, so the largest change in an iteration bounds the
    relative error of every score. Iteration stops once that error is within ``tolerance``.
    """
    edges = materialize(edges)
    endpoints = array(
        struct(col("origin").alias("node"), "weight"),
        struct(col("dest").alias("node"), lit(0).alias("weight")),
    )
    nodes = materialize(
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))

    transition_weight = STEP_SIZE * damping * col("weight") / col("out_weight")
    transitions = materialize(
        edges.join(nodes, col("origin") == col("node"))
        .select("node", "dest", transition_weight.alias("share"))
        .union(nodes.select("node", "node", lit(1 - STEP_SIZE)))
    )
    transitions = broadcast_if_small(transitions)
    score = col("score")
    update_exprs = [
        (STEP_SIZE + F.sum(score * col("share"))).alias("score"),
        F.max(when(col("node") == col("dest"), score)).alias("before"),
    ]
    scores = nodes.withColumn("score", lit(1 / (1 - damping)))
    while True:
        for _ in range(STEPS_PER_CHECK):
            scores = (
                scores.join(transitions, "node")
                .groupBy(col("dest").alias("node"))
                .agg(*update_exprs)
            )
        scores = materialize(scores.join(nodes, "node"))
        total_mass, propagated_mass, max_delta = scores.agg(
            F.sum(score),
            damping * total(when(col("out_weight") > 0, score)),
            F.max(F.abs(score - col("before"))) / STEP_SIZE,
        ).first()
        if 2 * max_delta <= tolerance * (1 - max_delta):
            return scores.select(
                "node", "out_weight", (score / total_mass).alias("score")
            )
        # Rescale: at convergence, the mass not propagated along edges equals the sum of base scores.
        scores = scores.withColumn(
            "score", score * (node_count / (total_mass - propagated_mass))
        )


def earliest_arrivals(
    edges: DataFrame, graph_keys: Sequence[str], source: str, min_wait: int
) -> DataFrame:
    """Find the earliest ``arrival`` at each ``node`` reachable from ``source``, per ``graph_keys``.

    Edges have a ``departure`` and an ``arrival`` time. An edge can be taken only if it departs at
    least ``min_wait`` after the arrival at its origin. Each iteration expands only the nodes whose
    arrival improved in the previous one.
    """
    candidate_edges = edges.filter(col("dest") != source)

    def select_arrivals(traversed_edges: DataFrame) -> DataFrame:
        return traversed_edges.select(*graph_keys, col("dest").alias("node"), "arrival")

    arrivals = select_arrivals(
        candidate_edges.filter(col("origin") == source)
    ).withColumn("known", lit(None).cast(edges.schema["arrival"].dataType))
    while True:
        best_arrivals = materialize(
            arrivals.groupBy(*graph_keys, "node").agg(
                F.min("arrival").alias("arrival"), F.min("known").alias("known")
            )
        )
        improved_arrivals = best_arrivals.filter(
            ~col("arrival").eqNullSafe(col("known"))
        )
        if improved_arrivals.isEmpty():
            return best_arrivals.drop("known")
        ready_times = improved_arrivals.select(
            *graph_keys,
            col("node").alias("origin"),
            (col("arrival") + min_wait).alias("ready")
        )
        feasible_edges = candidate_edges.join(
            broadcast_if_small(ready_times), [*graph_keys, "origin"]
        ).filter(col("departure") >= col("ready"))
        arrivals = best_arrivals.withColumn("known", col("arrival")).unionByName(
            select_arrivals(feasible_edges), allowMissingColumns=True
        )
