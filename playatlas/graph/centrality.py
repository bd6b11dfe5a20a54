"""Node centrality measures: PageRank, harmonic closeness and betweenness."""

import itertools
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log,
    sqrt,
    when,
)

from playatlas.graph.blocks import ARCS_PER_BLOCK, BlockPartitioning
from playatlas.graph.components import connected_components
from playatlas.graph.network import STEPS_PER_CHECKPOINT, Graph, iterate, own
from playatlas.graph.paths import SearchResult, sample_origins, shortest_paths
from playatlas.graph.sweeps import BlockedMultiSourceBFS
from playatlas.operators.joins import global_aggregate
from playatlas.sources.scratch import materialize

BETWEENNESS_ERROR = 0.17

# The estimated top-k nodes should account for at least TOP_SHARE of the betweenness of the true top k,
# even if every estimate is off by STANDARD_ERRORS standard errors in the worst-case direction.
TOP_SHARE = 0.8
STANDARD_ERRORS = 3


def pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to a relative ``tolerance``. Scores sum to 1.

    An undirected graph has real eigenvalues, so Chebyshev acceleration applies and converges in a third of the
    steps of power iteration. Once every node's residual is within ``tolerance`` relative to the teleport term, every
    score is within ``tolerance`` of its true value, because the same non-negative inverse matrix applies to both.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("the damping must lie in [0, 1) and the tolerance above 0")

    def update_scores(state: DataFrame) -> DataFrame:
        score = (
            1
            - damping
            + damping * F.sum(col("guess") * col("weight") / col("strength"))
        )
        # Chebyshev relaxation factor. The first step uses 1, and the recurrence continues as if it had been 2.
        prev_omega = when(own("stretch") == 1, 2).otherwise(own("stretch"))
        omega = 1 / (1 - damping**2 * prev_omega / 4)
        return (
            graph.send(state)
            .groupBy("node")
            .agg(
                own("strength").alias("strength"),
                score.alias("score"),
                omega.alias("stretch"),
                (omega * score + (1 - omega) * own("last_guess")).alias("guess"),
                own("guess").alias("last_guess"),
            )
        )

    initial = graph.nodes.withColumns(
        {"guess": lit(1.0), "last_guess": lit(1.0), "stretch": lit(0.0)}
    )
    converged = iterate(
        initial,
        update_scores,
        F.abs(col("score") - col("last_guess")) > tolerance * (1 - damping),
    )
    return converged.select(
        "node",
        (col("score") / global_aggregate(converged, F.sum("score"))).alias("score"),
    )


def _send_merged_sketches(blocks: BlockPartitioning, state: DataFrame) -> DataFrame:
    """Send sketches to neighbors, pre-aggregating by destination node within each block before the shuffle."""
    passthrough_cols = (
        own(name).alias(name) for name in ("distance", "reach", "closeness")
    )
    merged = (
        blocks.deal(blocks.arcs)
        .join(state.hint("shuffle_hash"), ["block", "node"])
        .groupBy("block", "next_block", "neighbor")
        .agg(
            hll_union_agg("ball").alias("ball"),
            F.sum("hop").alias("degree"),
            F.min("hop").alias("hop"),
            *passthrough_cols
        )
    )
    return blocks.deal(
        merged.drop("block").withColumnsRenamed(
            {"next_block": "block", "neighbor": "node"}
        )
    )


def harmonic_closeness(
    graph: Graph, sketch_bits: int = 10, arcs_per_block: int = ARCS_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and estimated ``closeness``, the sum of 1/d over reachable nodes.

    Each node keeps a HyperLogLog sketch of the nodes within d hops and merges its neighbors' sketches to get
    those within d + 1 (Boldi and Vigna, 2013). The standard error is about ``2 ** (-sketch_bits / 2)``.
    Sketches are expensive to shuffle, so large graphs are partitioned into blocks within which they merge locally.
    """
    blocks = None if graph.broadcasts_arcs else BlockPartitioning(graph, arcs_per_block)
    keys = ["block", "node"] if blocks else ["node"]

    def expand_neighborhoods(state: DataFrame) -> DataFrame:
        distance = col("distance")
        estimate = greatest(hll_sketch_estimate("ball"), "last_reach")
        messages = (
            _send_merged_sketches(blocks, state)
            if blocks
            else graph.send(state).withColumn("degree", col("hop"))
        )
        return (
            messages.groupBy(*keys)
            .agg(
                hll_union_agg("ball").alias("ball"),
                F.sum("degree").alias("degree"),
                (own("distance") + 1).alias("distance"),
                own("reach").alias("last_reach"),
                own("closeness").alias("closeness"),
            )
            .withColumn(
                "reach", when(distance == 1, col("degree") + 1).otherwise(estimate)
            )
            .withColumn(
                "closeness",
                col("closeness") + (col("reach") - col("last_reach")) / distance,
            )
        )

    nodes = (
        blocks.nodes if blocks else graph.nodes.select("node", col("node").alias("id"))
    )
    singleton_sketches = nodes.groupBy(*keys).agg(
        hll_sketch_agg("id", sketch_bits).alias("ball")
    )
    initial = singleton_sketches.withColumns(
        {"distance": lit(0), "reach": lit(1), "closeness": lit(0.0)}
    )
    converged = iterate(
        initial,
        expand_neighborhoods,
        col("reach") > col("last_reach"),
        blocks.deal if blocks else None,
    )
    return converged.join(nodes, keys).select(
        col("id").alias("node"), "degree", "closeness"
    )


def _backpropagate_credits(
    graph: Graph, state: DataFrame, receivers: DataFrame
) -> DataFrame:
    """Add a BFS level of ``receivers`` to the state, with credits propagated from the most recently added level.

    A node's credit for power p is the sum of 1 / (n_paths * hops^p) over the endpoints of all shortest paths that
    continue from it. Contributions also reach neighbors on other levels, where they are discarded.
    """
    messages = graph.send(state, senders=col("is_new")).withColumn("is_new", lit(False))

    def aggregate_credit(name: str, power: int) -> Column:
        incoming_credit = F.sum(
            col("hop") * (col(name) + 1 / (col("n_paths") * F.pow("hops", power)))
        )
        return when(own("is_new"), incoming_credit).otherwise(own(name)).alias(name)

    passthrough_cols = (own(name).alias(name) for name in ("hops", "n_paths", "is_new"))
    return (
        messages.select(*state.columns, "hop")
        .unionByName(receivers.withColumn("hop", lit(0)))
        .groupBy("origin", "node")
        .agg(
            *passthrough_cols,
            aggregate_credit("credit2", 2),
            aggregate_credit("credit3", 3)
        )
        .filter(col("hops").isNotNull())
    )


def _accumulate_dependencies(graph: Graph, search: SearchResult) -> Iterator[DataFrame]:
    """Run Brandes' accumulation for all origins at once, deepest level first. Yield ``(node, dependency)`` batches."""
    dependency = expr(
        "n_paths * greatest(3 * pow(hops, 2) * credit2 - 2 * pow(hops, 3) * credit3, 0)"
    )
    initial_cols = {"credit2": lit(0.0), "credit3": lit(0.0), "is_new": lit(True)}
    state = None
    for hops in range(search.depth, 0, -1):
        receivers = graph.by_origin(search.level(hops).drop("via")).withColumns(
            initial_cols
        )
        state = (
            receivers
            if state is None
            else _backpropagate_credits(graph, state, receivers)
        )
        if hops == 1:
            yield state.select("node", dependency)
        elif hops % STEPS_PER_CHECKPOINT == 1:
            state = materialize(state)
            yield state.filter(~col("is_new")).select("node", dependency)
            state = graph.by_origin(state.filter("is_new"))


def _is_top_k_stable(estimates: DataFrame, k: int) -> bool:
    """Check whether the top ``k`` nodes meet ``TOP_SHARE`` at their lower bounds, with all others at upper bounds."""
    estimate = col("betweenness")
    margin = col("margin")
    top_k = estimates.orderBy(estimate.desc(), "node").limit(k)
    lower_bounds = dict(
        top_k.select("node", greatest(estimate - margin, "total")).collect()
    )
    others = estimates.filter(~col("node").isin(list(lower_bounds))).select(
        (estimate + margin).alias("at_most")
    )
    upper_bounds = [row.at_most for row in others.orderBy(desc("at_most")).take(k)]
    return sum(lower_bounds.values()) >= TOP_SHARE * sum(
        sorted([*lower_bounds.values(), *upper_bounds], reverse=True)[:k]
    )


def betweenness(
    graph: Graph, error: float = BETWEENNESS_ERROR, k: int | None = None
) -> DataFrame:
    """Estimate the ``betweenness`` of each ``node``. The estimate is unbiased for any fixed number of origins.

    Each component of n nodes is searched from a sample of ln(2n) / (2 error^2) origins, capped at n. If ``k`` is set,
    the sample is doubled until the standard errors show that the estimated top ``k`` nodes account for ``TOP_SHARE``
    of the betweenness of the true top ``k``. In the worst case, every node is sampled and the result is exact.

    A path contributes 3x^2 - 2x^3 to a node at fraction x of its length. The weights of both directions sum to 1,
    and the weighting avoids overestimating nodes near an origin (based on Geisberger et al., 2008).

    Small graphs are searched with one row per origin and edge. Larger graphs are partitioned into blocks.
    """
    is_small = graph.broadcasts_arcs and graph.n_arcs <= ARCS_PER_BLOCK
    blocked_bfs = (
        None
        if is_small
        else BlockedMultiSourceBFS(BlockPartitioning(graph, ARCS_PER_BLOCK))
    )
    components = connected_components(graph.links)
    size = col("size")
    total = col("total")
    dependency = col("part")
    sums = components.select("node", lit(0.0).alias("total"), lit(0.0).alias("squares"))
    n_sampled = lit(0)
    for doublings in itertools.count():
        n_origins = least(ceil(log(2 * size) / (2 * error**2)) * 2**doublings, size)
        max_origins, is_sample = components.agg(
            F.max(n_origins), bool_or(n_origins < size)
        ).first()
        origins = sample_origins(components, max_origins or 1).filter(
            col("rank").between(n_sampled + 1, n_origins)
        )
        if blocked_bfs:
            contributions = blocked_bfs.dependencies(
                origins.withColumn("search", col("rank") - n_sampled - 1)
            )
        else:
            batches = _accumulate_dependencies(graph, shortest_paths(graph, origins))
            contributions = (
                df.toDF("node", "part").select(
                    "node", dependency, dependency * dependency
                )
                for df in batches
            )
        by_node = reduce(DataFrame.union, contributions, sums).groupBy("node")
        sums = materialize(by_node.sum("total", "squares").toDF(*sums.columns))
        n_sampled = n_origins
        variance = greatest(
            col("squares") - total * total / n_sampled, lit(0)
        ) / greatest(n_sampled - 1, lit(1))
        # Origins are sampled without replacement. Estimating the variance requires at least two.
        margin = when(
            n_sampled > 1,
            STANDARD_ERRORS * sqrt(variance * size * (size - n_sampled) / n_sampled),
        )
        estimates = sums.join(components, "node").withColumns(
            {
                "betweenness": total * size / n_sampled,
                "margin": margin.otherwise(size**2),
            }
        )
        if not k or not is_sample or _is_top_k_stable(estimates, k):
            return estimates.select("node", "betweenness")
