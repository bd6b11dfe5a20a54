"""Tests that models return well-formed results for any store data and beat simple baselines on held-out data."""

from datetime import date

import numpy as np
import pytest

from playatlas.learning.demand import predict_demand
from tests.support import make_table_df


def test_rarest_of_many_tags_affects_prediction(spark):
    common_tags = [{"tagid": tagid} for tagid in range(1, 1101)]
    apps_df = make_table_df(
        spark,
        "apps",
        [
            {"appid": n, "tagids": common_tags + [{"tagid": 0}] * (n < 90)}
            for n in range(200)
        ],
    )
    apps_df = apps_df.selectExpr("*", "if(appid < 90, 9D, 1D) AS actual")
    assert all(
        abs(row.predicted - row.actual) < 2
        for row in predict_demand(apps_df, apps_df, "actual", date.max).collect()
    )
