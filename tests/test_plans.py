"""Physical plan shapes: no Cartesian products or nested-loop joins, no
Python in the feature plans, no single-partition windows, and scans that
read only the needed columns."""

import contextlib
import io
import re

import pytest

from loomkit.plans.basket import queries as bq
from loomkit.plans.bidding import queries as dq
from loomkit.plans.forecast import queries as fq
from loomkit.plans.trading import queries as tq


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PLANS = {
    "reorder_training_set": bq.training_rows,
    "reorder_scoring_set": bq.scoring_rows,
    "user_category_shares": bq.user_category_shares,
    "daily_station_temperature": fq.area_temperature,
    "temperature_regression_fit": fq.temperature_regression_fit,
    "reserve_acf": fq.reserve_acf,
    "momentum_trade_actions": lambda s, d: tq.bx.momentum_actions(
        tq.bx.scale_by_open_bounds(tq._bars(s, d))),
    "stochastic_oscillator": tq.stochastic_oscillator,
    "next_day_load_profile": dq.next_day_load_profile,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_cartesian_or_nested_loops(spark, sf_tiny, name):
    plan = _plan(PLANS[name](spark, sf_tiny))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["reorder_training_set", "reorder_scoring_set",
                                  "user_category_shares", "daily_station_temperature",
                                  "stochastic_oscillator", "next_day_load_profile"])
def test_feature_plans_stay_in_the_jvm(spark, sf_tiny, name):
    plan = _plan(PLANS[name](spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_flagship_scans_are_pruned_and_filtered(spark, sf_tiny):
    plan = _plan(bq.training_rows(spark, sf_tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    products = [s for s in schemas if "aisle_id" in s]
    assert products and all("product_name" not in s for s in products)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(order_id\)", plan)
