"""DataFrame-backed graph and the convergence loop shared by the iterative algorithms."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    sequence,
    stack,
    when,
    zeroifnull,
)

from playatlas.operators.joins import lookup_join, shuffle_partitions
from playatlas.sources.scratch import materialize, snapshot

# Checkpoint interval: long enough to amortize the write, short enough to keep recomputation cheap.
STEPS_PER_CHECKPOINT = 4

# Spark sizes tasks by the state's bytes, which underestimates the cost of message passing above this mean degree.
DENSE_DEGREE = 32

# Broadcast threshold in arcs (about 40 MB). Larger graphs use a shuffle join.
MAX_BROADCAST_ARCS = 1_000_000

Step = Callable[[DataFrame], DataFrame]


class Graph:
    """A graph given by its links ``(source, target, weight)``, each listed once and none a loop."""

    def __init__(self, links: DataFrame, max_broadcast_arcs: int = MAX_BROADCAST_ARCS):
        self.links = materialize(
            links.select("source", "target", "weight").hint("rebalance")
        )
        self._max_broadcast_arcs = max_broadcast_arcs

    def _ends(self) -> DataFrame:
        both_directions = stack(lit(2), "source", "target", "target", "source")
        return self.links.select(both_directions.alias("node", "neighbor"), "weight")

    @cached_property
    def nodes(self) -> DataFrame:
        """Each ``node`` with its ``degree`` and ``strength`` (the sum of its edge weights)."""
        totals = (
            self._ends()
            .groupBy("node")
            .agg(count("*").alias("degree"), F.sum("weight").alias("strength"))
        )
        return materialize(totals)

    @cached_property
    def arcs(self) -> DataFrame:
        """``(node, neighbor, weight, hop)``: edges in both directions (hop 1) plus zero-weight self-loops (hop 0).

        The self-loop lets a node send its state to itself, so each step reads the state only once. Joining the
        state back instead would double the size of the query plan at every step.
        """
        self_loops = self.nodes.select(
            "node", col("node").alias("neighbor"), lit(0.0), lit(0)
        )
        return materialize(self._ends().withColumn("hop", lit(1)).union(self_loops))

    @cached_property
    def _size(self) -> Row:
        n_arcs = zeroifnull(F.sum(col("degree") + 1))
        return self.nodes.agg(
            count("*").alias("n_nodes"), n_arcs.alias("n_arcs")
        ).first()

    @property
    def n_arcs(self) -> int:
        """The number of ``arcs``."""
        return self._size.n_arcs

    @property
    def broadcasts_arcs(self) -> bool:
        """Whether ``arcs`` is small enough to broadcast."""
        return self.n_arcs <= self._max_broadcast_arcs

    def by_origin(self, state: DataFrame) -> DataFrame:
        """Repartition the search state by ``origin`` if the arcs are broadcast, so later steps need no shuffle."""
        return (
            state.repartition(shuffle_partitions(state), "origin")
            if self.broadcasts_arcs
            else state
        )

    def send(self, state: DataFrame, senders: Column | None = None) -> DataFrame:
        """Send each state row along its node's arcs, returning messages from ``sender`` to ``node``.

        Rows that don't match the ``senders`` predicate are sent only along their self-loop.
        """
        is_partitioned_by_origin = self.broadcasts_arcs and "origin" in state.columns
        if (
            self._size.n_arcs > DENSE_DEGREE * self._size.n_nodes
            and not is_partitioned_by_origin
        ):
            state = state.repartition(shuffle_partitions(state))
        join_keys = ["node"]
        if senders is not None:
            state = state.withColumn(
                "hop", explode(sequence(lit(0), senders.cast("int")))
            )
            join_keys.append("hop")
        arcs = broadcast(self.arcs) if self.broadcasts_arcs else self.arcs
        return lookup_join(arcs, state, join_keys).withColumnsRenamed(
            {"node": "sender", "neighbor": "node"}
        )


def own(column: str) -> Column:
    """Return an aggregate over messages that selects the receiving node's own value of ``column``."""
    return F.max(when(col("hop") == 0, col(column)))


def iterate(
    state: DataFrame, step: Step, is_active: Column, partition_fn: Step | None = None
) -> DataFrame:
    """Apply ``step`` until no row matches ``is_active``. ``partition_fn`` repartitions the state after each read.

    The state is checkpointed to the shared directory every few steps, and each checkpoint replaces the previous one.
    Keep any value that changes between steps in the state, so that Spark compiles the step only once.
    """
    previous_checkpoint = None
    while True:
        state = partition_fn(state) if partition_fn else state
        for _ in range(STEPS_PER_CHECKPOINT):
            state = step(state)
        checkpoint = snapshot(state)
        if previous_checkpoint:
            previous_checkpoint.folder.discard()
        previous_checkpoint = checkpoint
        state = checkpoint.rows
        if state.filter(is_active).isEmpty():
            return state
