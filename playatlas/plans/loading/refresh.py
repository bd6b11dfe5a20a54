"""End-to-end pipeline from landed files to the exported games map."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playatlas.concurrency import run_concurrently
from playatlas.operators.games_map import graph_edges, graph_nodes
from playatlas.plans.audience.pair_table import PairTable
from playatlas.plans.loading.loaders import load_apps, load_reviews, load_tags
from playatlas.sources.csv_exports import export_edges, export_nodes
from playatlas.sources.scratch import output_folder
from playatlas.sources.tables import Table


def refresh_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the three loads, rebuild the pair table and export the games map; return each output's row count.

    Every stage is idempotent and commits independently, so an interrupted job can simply be rerun. The pair
    table, by far the most expensive stage, is rebuilt only if it is out of sync with the review table.
    """
    out_dir = output_folder(spark, out_dir)

    def refresh_tag_outputs() -> dict[str, DataFrame]:
        return {"store_tags": load_tags(spark, data_dir, out_dir)}

    def refresh_app_outputs() -> dict[str, DataFrame]:
        apps = load_apps(spark, data_dir, out_dir)
        return {"apps": apps, "map_nodes": export_nodes(graph_nodes(apps), out_dir)}

    def refresh_review_outputs() -> dict[str, DataFrame]:
        reviews = load_reviews(spark, data_dir, out_dir)
        review_paths = Table(spark, out_dir, "reviews").paths()
        pair_table = PairTable(spark, out_dir)
        if not pair_table.is_current(review_paths):
            pair_table.rebuild(review_paths)
        pairs = pair_table.read()
        edges = export_edges(graph_edges(pairs), out_dir)
        return {"reviews": reviews, "app_shared_reviewers": pairs, "map_edges": edges}

    row_counts = [
        df.agg(lit(name).alias("output_name"), count("*").alias("n_rows"))
        for outputs in run_concurrently(
            spark, refresh_tag_outputs, refresh_app_outputs, refresh_review_outputs
        )
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)
