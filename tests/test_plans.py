"""Plan shape: filters reach the scan, facts are reduced before joins, no Python in the plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

from paddock.operators import marts
from paddock.operators.clean import on_load_date
from paddock.operators.tables import Lake
from paddock.plans import silver as silver_jobs
from paddock.plans.gold import gold_frames
from paddock.plans.inputs import FeedFolder


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_load_date_filter_reaches_the_parquet_scan(spark, odd):
    lake = Lake(spark, tempfile.mkdtemp(prefix="paddock-plan-"), namespace="t_plan")
    silver_jobs.seed_silver(lake, FeedFolder(spark, odd))
    plan = plan_text(lake.read("silver", "lap_times").filter(on_load_date(dt.date(2026, 3, 3))))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(ingestion_date" in pushed[0] and "LessThan(ingestion_date" in pushed[0]


def test_copies_are_looked_for_only_after_the_shuffle(spark, odd):
    for feed in ("results", "pit_stops", "lap_times", "qualifying"):
        plan = plan_text(FeedFolder(spark, odd).silver(feed), "simple")
        assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):], feed


def test_facts_are_aggregated_before_the_race_join(spark, odd):
    feeds = FeedFolder(spark, odd)
    plan = plan_text(marts.driver_performance(feeds.silver("results"), feeds.race_lookup()), "simple")
    join_at = min(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    below = "\n".join(plan.splitlines()[join_at:])
    assert "partial_sum(points" in below and "partial_count(position" in below


def test_gold_plans_have_no_python_and_no_pairwise_joins(spark, odd):
    feeds = FeedFolder(spark, odd)
    for name, frame in gold_frames(feeds).items():
        plan = plan_text(frame(), "simple")
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (name, banned)
