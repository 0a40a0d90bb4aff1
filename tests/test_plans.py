"""Physical plans: no cartesian products or row-at-a-time Python, and top-1 limits applied before shuffles."""

from citylake.plans import transit


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delay_board_plan(spark, data_dir):
    plan = _plan(transit.current_arrival_delay(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top1_uses_window_group_limit(spark, data_dir):
    plan = _plan(transit.next_scheduled_arrivals(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(transit.route_trip_profile(spark, f"{data_dir}/sf0.001"))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and not any("shape_id" in s or "block_id" in s for s in schemas)
