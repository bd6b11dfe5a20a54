"""Item embeddings from random projection and propagation over the group-item graph (Chen et al., 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, pmod, sqrt

from playatlas.operators.joins import lookup_join, estimate_task_count
from playatlas.operators.pairs import find_large_groups
from playatlas.sources.scratch import materialize

# Fraction of the mean vector subtracted in each pass. Below 1 so that a single item's vector doesn't become zero.
CENTERING = 0.95

MEMBERS_PER_BLOCK = 1_000_000

MEAN = "sum({}) / count(*)"


def _per_dimension_exprs(dims: list[str], template: str) -> list[Column]:
    """Build one SQL expression per dimension. Vectors are stored as scalar columns to allow map-side aggregation."""
    return [expr(f"{template.format(dim)} AS {dim}") for dim in dims]


def _l2_normalize(vectors: DataFrame, dims: list[str]) -> DataFrame:
    norm = sqrt(expr(" + ".join(f"{dim} * {dim}" for dim in dims)))
    return vectors.withColumn("length", norm).select(
        "item", *_per_dimension_exprs(dims, "{} / length")
    )


def _sum_and_normalize(df: DataFrame, dims: list[str]) -> DataFrame:
    return _l2_normalize(
        df.groupBy("item").agg(*_per_dimension_exprs(dims, "sum({})")), dims
    )


def _center_vectors(vectors: DataFrame, dims: list[str]) -> DataFrame:
    """Center and renormalize the vectors to remove their shared bias toward the most popular items."""
    mean = vectors.agg(*_per_dimension_exprs(dims, "coalesce(avg({}), 0)")).first()
    return _l2_normalize(
        vectors.withColumns({dim: col(dim) - CENTERING * mean[dim] for dim in dims}),
        dims,
    )


def _with_group_means(
    members: DataFrame, vectors: DataFrame, dims: list[str], n_blocks: int
) -> DataFrame:
    """Join each member with the mean vector of its group.

    Groups are hash-partitioned into blocks, and each block receives an item's vector once, regardless of how many
    of its groups contain the item. Means are computed and joined back within the partition, so they are never shuffled.
    """
    with_block = members.withColumn("block", pmod(F.hash("group"), lit(n_blocks)))
    lookup = (
        with_block.select("block", "item")
        .distinct()
        .join(vectors, "item")
        .repartitionById(n_blocks, "block")
    )
    partitioned = with_block.repartitionById(n_blocks, "block").hint("merge")
    by_group = partitioned.join(lookup, ["block", "item"]).groupBy("block", "group")
    return partitioned.join(
        by_group.agg(*_per_dimension_exprs(dims, MEAN)), ["block", "group"]
    ).drop("block")


def item_embeddings(
    members: DataFrame, n_dimensions: int, passes: int = 2
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each ``item``, such that items sharing groups are close together.

    Each group gets a random vector seeded by its ID, and each item is initialized to the sum over its groups, which
    preserves cosine similarity between audiences. Each pass propagates the vectors to the groups and back. This
    averages out noise and captures similar but non-identical audiences without generating item pairs.
    """
    dims = [f"x{index}" for index in range(n_dimensions)]
    # Co-locate each item's rows so that the first sum is computed almost entirely map-side.
    members = materialize(members.distinct().hint("rebalance", "item"))
    n_blocks = estimate_task_count(members, members.count(), MEMBERS_PER_BLOCK)
    large_groups = find_large_groups(members, MEMBERS_PER_BLOCK)
    has_large_groups = not large_groups.isEmpty()
    regular, skewed = (
        members.join(broadcast(large_groups), "group", how)
        for how in ("left_anti", "left_semi")
    )
    random_vectors = members.select(
        "item", *_per_dimension_exprs(dims, "xxhash64(`group`, '{}') / pow(2, 63)")
    )
    vectors = _sum_and_normalize(random_vectors, dims)
    for _ in range(passes):
        with_means = _with_group_means(regular, vectors, dims, n_blocks)
        if has_large_groups:
            means = (
                lookup_join(skewed, vectors, "item")
                .groupBy("group")
                .agg(*_per_dimension_exprs(dims, MEAN))
            )
            with_means = with_means.unionByName(lookup_join(skewed, means, "group"))
        vectors = _center_vectors(
            materialize(_sum_and_normalize(with_means, dims)), dims
        )
    return vectors.select("item", array(*dims).alias("embedding"))
