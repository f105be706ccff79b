"""Graph algorithm primitives implemented as joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from trailmart.operators.skew import find_hot_keys
from trailmart.runtime import materialize

# Iterations that run as one job and reuse one shuffle of the edges before lineage is truncated.
STEPS_PER_JOB = 8


class DirectedGraph:
    """Directed edges from `node` to `target`, materialized once for repeated traversal."""

    def __init__(self, edges: DataFrame) -> None:
        self.rows = materialize(edges)
        self._hubs = find_hot_keys(self.rows, "node")

    def follow(self, messages: DataFrame) -> DataFrame:
        """Propagate each row along the outgoing edges of its `node`, replacing it with the target.

        The edges of a high-degree node are salted by target, and its row is replicated per salt.
        """
        edges, join_keys = self.rows, ["node"]
        if self._hubs:
            num_salts = self._hubs.part_count()
            edges = edges.withColumn("_salt", pmod(F.hash("target"), num_salts))
            messages = messages.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            join_keys = ["node", "_salt"]
        return (
            messages.join(edges, join_keys)
            .drop(*join_keys)
            .withColumnRenamed("target", "node")
        )

    def walk(
        self, messages: DataFrame, num_steps: int, *aggregates: Column
    ) -> DataFrame:
        """Run `num_steps` rounds of message passing, applying `aggregates` per receiving node."""
        for _ in range(num_steps):
            messages = self.follow(messages).groupBy("node").agg(*aggregates)
        return messages


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with a representative of its `component`.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    The graph shrinks by a constant factor in expectation, so even a long chain needs only a
    logarithmic number of progressively cheaper iterations (Bögeholz, Brand and Todor, ICDE 2020).
    Nodes with no edge to another node are excluded.
    """
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not contractions or not edges.isEmpty():
        # Reuse each seed for two iterations so that a star graph collapses instead of only halving.
        representatives = materialize(
            _find_min_hash_neighbours(edges, seed=len(contractions) // 2)
        )
        contractions.append(representatives)
        edges = _normalize_edges(
            edges.join(representatives.toDF("a", "new_a"), "a")
            .join(representatives.toDF("b", "new_b"), "b")
            .selectExpr("new_a AS a", "new_b AS b")
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a != b").distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("node"))

    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    return endpoints.groupBy("node").agg(
        F.min(least(sort_key("a"), sort_key("b")))["node"].alias("component")
    )
