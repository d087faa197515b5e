"""Graph algorithms as iterative joins. Intermediate results are materialized to truncate lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.operators.joins import join_aggregate
from feedflow.storage.scratch import materialize, materialize_with_metrics

_HOPS_PER_JOB = 3
_ITERATIONS_PER_JOB = 5


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve (node, parent) edges to (node, root, depth) by pointer jumping.

    A node whose parent is null or unknown is a root. Root and depth are null for nodes whose
    ancestor chain reaches a cycle. Each iteration quadruples the distance covered, so a chain of a
    million edges takes ten iterations.
    """
    edges = materialize(edges)
    known_nodes = edges.select(F.col("node").alias("_known"))
    is_root = F.col("parent").isNull() | F.col("_known").isNull()
    # Nodes without a parent join on their own id; null join keys would all go to one partition.
    state = edges.join(
        known_nodes, F.coalesce("parent", "node") == F.col("_known"), "left"
    ).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("done"),
    )
    resolved = state.limit(0)
    while True:
        state, metrics = materialize_with_metrics(
            state, done=F.count_if("done"), open=F.count_if(~F.col("done"))
        )
        resolved = resolved.unionByName(state.where("done"))
        unresolved = state.where(~F.col("done"))
        # Each iteration resolves at least the shallowest remaining node that has a root, so no
        # progress means that all remaining nodes lead to cycles.
        if not metrics["open"] or not metrics["done"]:
            break
        # Spark infers this filter for only some hops; making it explicit lets all reuse one shuffle.
        ancestors = resolved.unionByName(unresolved).where("ancestor IS NOT NULL")
        ancestors = ancestors.toDF("ancestor", "_next", "_depth", "_done")
        state = unresolved
        for _ in range(_HOPS_PER_JOB):
            state = state.join(ancestors, "ancestor").selectExpr(
                "node", "_next AS ancestor", "depth + _depth AS depth", "_done AS done"
            )
    node_roots = resolved.select("node", F.col("ancestor").alias("root"), "depth")
    return node_roots.unionByName(unresolved.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of (source, target) edges as (node, component).

    A component is identified by its minimum node, which gets no row of its own. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count.
    """
    high = F.greatest("source", "target")
    low = F.least("source", "target")
    pairs = (
        edges.select(high.alias("high"), low.alias("low"))
        .where("high != low")
        .distinct()
    )
    pairs = materialize(pairs)
    while not _is_star_forest(pairs):
        pairs = materialize(_small_star(_large_star(pairs)))
    return pairs.toDF("node", "component")


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = pairs.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_high) = 1 AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").isEmpty()


def _min_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    min_neighbours = _min_neighbours(pairs).withColumnRenamed("high", "low")
    return join_aggregate(pairs, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_aggregate(pairs, _min_neighbours(pairs), ["high"], "inner")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_salt: int = 1_000_000,
) -> DataFrame:
    """Compute PageRank over distinct (source, target) edges and return (node, incoming, score).

    Scores start uniform. Each iteration propagates them along the edges and evenly redistributes
    the mass lost to damping and dangling nodes. A score is therefore a weighted sum of the node's
    mass after 0, 1, 2, ... propagation steps, starting from one unit per node. Propagation needs no
    global aggregate between steps, so several run in one job, and the weights are derived from the
    per-step totals at the end.
    """
    edges = materialize(edges)
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum(1 - F.col("is_target")).alias("outgoing"),
        F.sum("is_target").alias("incoming"),
    )
    nodes, metrics = materialize_with_metrics(
        degrees.withColumn("parts", F.ceil(F.col("outgoing") / edges_per_salt)),
        nodes=F.count("*"),
        most_parts=F.max("parts"),
    )
    if not metrics["nodes"]:
        return nodes.select("node", "incoming", F.lit(0.0).alias("score"))

    step_mass = _propagate_rank_mass(
        edges, nodes, iterations, damping, is_split=metrics["most_parts"] > 1
    )
    totals = dict(step_mass.groupBy("moves").agg(F.sum("mass")).collect())
    weights = [1 / metrics["nodes"]]
    for _ in range(iterations):
        retained_mass = sum(
            weight * totals.get(step, 0.0) for step, weight in enumerate(weights, 1)
        )
        weights = [(1 - retained_mass) / metrics["nodes"], *weights]
    score = F.sum(F.col("mass") * F.get(F.lit(weights), "moves")).alias("score")
    return nodes.select("node", "incoming").join(
        step_mass.groupBy("node").agg(score), "node"
    )


def _propagate_rank_mass(
    edges: DataFrame, nodes: DataFrame, num_steps: int, damping: float, is_split: bool
) -> DataFrame:
    """Return (node, moves, mass) for propagation steps 0 through ``num_steps``.

    Steps in the same job reuse a single shuffle of the edges. Sources with a very high out-degree
    are salted, and their mass is replicated for each salt.
    """
    join_keys = ["node", "part"] if is_split else ["node"]
    transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "node",
        F.pmod(F.xxhash64("target"), F.greatest("parts", F.lit(1))).alias("part"),
        "target",
        (damping / F.col("outgoing")).alias("share"),
    )
    # Spark infers this filter for all but a job's last step; making it explicit keeps the scans
    # identical.
    transitions = materialize(transitions.select(*join_keys, "target", "share")).where(
        "target IS NOT NULL"
    )
    salts = nodes.where("parts > 0").selectExpr(
        "node", "explode(sequence(0, parts - 1)) AS part"
    )

    def propagate(mass_df: DataFrame) -> DataFrame:
        source_mass = mass_df.join(salts, "node") if is_split else mass_df
        joined = transitions.join(source_mass.hint("shuffle_hash"), join_keys)
        contributions = joined.selectExpr("target AS node", "mass * share AS mass")
        return contributions.groupBy("node").agg(F.sum("mass").alias("mass"))

    results = [nodes.select("node", F.lit(1.0).alias("mass"), F.lit(0).alias("moves"))]
    for first_step in range(1, num_steps + 1, _ITERATIONS_PER_JOB):
        mass_df, batch = (
            results[-1].where(F.col("moves") == first_step - 1).drop("moves"),
            [],
        )
        for step in range(
            first_step, min(first_step + _ITERATIONS_PER_JOB, num_steps + 1)
        ):
            mass_df = propagate(mass_df)
            batch.append(mass_df.withColumn("moves", F.lit(step)))
        results.append(materialize(reduce(DataFrame.union, batch)))
    return reduce(DataFrame.union, results)
