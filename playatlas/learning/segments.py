"""Market segments: k-means over the apps' tag vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import with_position
from playatlas.sources.scratch import materialize


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An MLlib sparse vector. SQL has no constructor for one, but reads it from its stored fields without Python."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    stored = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(stored)), StructType([StructField("vector", VectorUDT())])
    )["vector"]


def _with_distances(assigned: DataFrame) -> DataFrame:
    """Each app's distance to the mean of its segment, from ``|x - m|^2 = 1 - 2 x.m + |m|^2`` over its own tags."""
    entries = assigned.select("appid", "segment", inline("entries"))
    means = (
        entries.groupBy("segment", "position")
        .agg(F.sum("weight").alias("total"))
        .join(assigned.groupBy("segment").count(), "segment")
        .select("segment", "position", (col("total") / col("count")).alias("mean"))
    )
    squares = means.groupBy("segment").agg(F.sum(F.pow("mean", 2)).alias("square"))
    distance = sqrt(greatest(1 - 2 * col("product") + col("square"), lit(0.0)))
    return (
        lookup_join(entries, means, ["segment", "position"])
        .groupBy("appid", "segment")
        .agg(F.sum(col("weight") * col("mean")).alias("product"))
        .join(squares, "segment")
        .select("appid", "segment", distance.alias("distance"))
    )


def segment_apps(vectors: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """Give each of the ``unit_tag_vectors`` a ``segment`` below ``k`` and its ``distance`` from that segment's mean."""
    entry = explode(map_from_arrays("tags", "weights")).alias("tagid", "weight")
    entries = materialize(vectors.select("appid", entry))
    columns = with_position(entries.select("tagid").distinct(), ["tagid"])
    n_tags = columns.count()
    rows = materialize(
        entries.join(columns, "tagid")
        .groupBy("appid")
        .agg(sort_array(collect_list(struct("position", "weight"))).alias("entries"))
        .withColumn(
            "features",
            _sparse_vector(n_tags, col("entries.position"), col("entries.weight")),
        )
    )
    if not n_tags:
        return _with_distances(rows.withColumn("segment", lit(0)))
    model = KMeans(k=k, seed=seed, maxIter=30, tol=0.005, predictionCol="segment").fit(
        rows
    )
    return _with_distances(materialize(model.transform(rows).drop("features")))
