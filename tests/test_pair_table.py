"""Tests for the scan and shuffle cost of incremental pair table updates."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from playatlas.operators.audience import shared_reviewers
from playatlas.plans.audience.pair_table import PairTable
from tests.support import make_table_df, physical_plan, collect_sorted_tuples


def test_extend_scans_stored_pairs_once_and_adds_totals_without_shuffle(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reviews = [
        {"recommendationid": n, "appid": n % 7, "author": {"steamid": n % 5}}
        for n in range(24)
    ]
    paths = [str(tmp_path / name) for name in ("stored", "landed")]
    for path, rows in zip(paths, (reviews[:16], reviews[16:])):
        make_table_df(spark, "reviews", rows).write.parquet(path)
    table = PairTable(spark, str(tmp_path))
    table.rebuild(paths[:1])
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        table.extend(paths)
    plans = [physical_plan(call.args[0]._df) for call in write_spy.call_args_list]
    assert (
        "".join(plans).count("shared_reviewers:bigint>") == 1
        and "Exchange hashpartitioning" not in plans[-1]
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        shared_reviewers(spark.read.parquet(*paths))
    )
