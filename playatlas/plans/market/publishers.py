"""Publisher portfolio reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    struct,
    when,
    zeroifnull,
)

from playatlas.functions.companies import company_names
from playatlas.functions.revenue import app_revenue
from playatlas.sources.datasets import read_table


def publisher_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's app count, developer count, total revenue and its top app's revenue share.

    An app with multiple publishers is counted in full for each.
    """
    publisher_apps = read_table(spark, data_dir, "apps").select(
        explode(company_names("publishers")).alias("publisher"),
        "appid",
        company_names("developers").alias("developers"),
        app_revenue().alias("revenue"),
    )
    revenue = col("revenue")
    total_revenue = col("total_revenue")
    totals = publisher_apps.groupBy("publisher").agg(
        count("*").alias("n_apps"),
        count_if(array_contains("developers", col("publisher"))).alias(
            "n_self_developed"
        ),
        F.sum(revenue).alias("total_revenue"),
        F.min(when(revenue.isNotNull(), struct(-revenue, "appid", revenue))).alias(
            "top"
        ),
    )
    developer_counts = (
        publisher_apps.select("publisher", explode("developers").alias("developer"))
        .groupBy("publisher")
        .agg(count_distinct("developer").alias("n_developers"))
    )
    return totals.join(developer_counts, "publisher", "left").select(
        "publisher",
        "n_apps",
        "n_self_developed",
        zeroifnull("n_developers").alias("n_developers"),
        "total_revenue",
        col("top.appid").alias("top_appid"),
        when(
            total_revenue > 0, col("top.revenue").cast("double") / total_revenue
        ).alias("top_share"),
    )
