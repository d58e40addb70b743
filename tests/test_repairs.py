"""Runs that stopped half way, loads applied twice and the rule for copies; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.operators import marts
from paddock.operators.clean import bronze_from_feed, silver_from_feed
from paddock.operators.tables import Lake
from paddock.plans.daily import build_gold, build_racing_lake, build_silver
from paddock.plans.gold import GOLD_TABLES
from paddock.plans.inputs import read_feed
from paddock.plans.silver import HISTORIES, merge_history_day
from paddock.sources.feeds import FEEDS
from paddock.sources.json_rescue import RESCUE_MAP, csv_records, typed_with_rescue
from paddock.sources.schemas import inventory
from tests.compare import rows

UTC = dt.timezone.utc


def _lake(spark, label):
    return Lake(spark, tempfile.mkdtemp(prefix=f"paddock-{label}-"), namespace=f"t_{label}")


def _tables(lake, layer, names):
    return {t: rows(lake.read(layer, t).toPandas(), sorted(lake.read(layer, t).columns)) for t in names}


def _land(spark, source, folder, keep):
    for feed in FEEDS:
        read_feed(spark, source, feed).filter(keep).coalesce(1).write.mode("append").parquet(f"{folder}/{feed}.parquet")


def test_a_build_stopped_before_or_within_gold_is_completed_by_the_next(spark, odd, monkeypatch):
    folder, cut = tempfile.mkdtemp(prefix="paddock-feeds-"), "timestamp'2026-01-12 00:00:00'"
    lake, once = _lake(spark, "stopped"), _lake(spark, "once")
    _land(spark, odd, folder, F.expr(f"ingestion_date < {cut}"))
    build_racing_lake(lake, folder)
    first = _tables(lake, "gold", GOLD_TABLES)
    _land(spark, odd, folder, F.expr(f"ingestion_date >= {cut}"))
    assert build_silver(lake, folder)["results"] > 0  # and here the run stops
    assert _tables(lake, "gold", GOLD_TABLES) == first

    def stop(*_):
        raise RuntimeError("stopped within gold")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(marts, "circuit_insights", stop)
        build_racing_lake(lake, folder)
    assert build_gold(lake) == ["circuit_insights"]
    build_racing_lake(once, folder)
    whole = _tables(once, "gold", GOLD_TABLES)
    assert _tables(lake, "gold", GOLD_TABLES) == whole != first
    assert build_gold(lake) == []


@pytest.mark.parametrize("feed", list(HISTORIES))
def test_a_date_with_two_loads_can_be_merged_again(spark, feed):
    day = dt.date(2026, 3, 1)
    stamps = [dt.datetime(2026, 2, 1, 6, tzinfo=UTC), dt.datetime(2026, 3, 1, 6, tzinfo=UTC), dt.datetime(2026, 3, 1, 18, tzinfo=UTC)]
    loads = [{1: "A", 2: "A", 3: "A"}, {1: "B", 2: "B", 4: None}, {1: "A", 2: "C", 4: "A"}]
    spec = FEEDS[feed]
    id_column = spec.columns[0]
    landed = spark.createDataFrame([(key, value, stamp) for stamp, load in zip(stamps, loads) for key, value in load.items()], f"{id_column} long, nationality string, ingestion_date timestamp")
    bronze = bronze_from_feed(spec, landed)
    lake = _lake(spark, f"twice_{feed}")
    merge_history_day(lake, bronze, feed, dt.date(2026, 2, 1))
    assert merge_history_day(lake, bronze, feed, day) == 6
    table = HISTORIES[feed][0]
    before = _tables(lake, "silver", [table])
    assert merge_history_day(lake, bronze, feed, day) == 0
    assert merge_history_day(lake, bronze, feed, dt.date(2026, 2, 1)) == 0
    assert _tables(lake, "silver", [table]) == before
    assert lake.read("silver", table).filter("is_current").count() == 4


def test_only_rows_delivered_equal_in_every_column_are_copies(spark):
    stamp = dt.datetime(2026, 3, 1, 6, tzinfo=UTC)
    landed = spark.createDataFrame([(1, 7, 1, stamp), (1, 7, 1, stamp), (1, 7, 11, stamp)], "resultId long, raceId long, statusId int, ingestion_date timestamp")
    silver = silver_from_feed(FEEDS["results"], landed)
    assert "statusId" not in silver.columns and silver.count() == 2


def test_copies_without_race_or_driver_go_too(spark):
    stamp = dt.datetime(2026, 3, 1, 6, tzinfo=UTC)
    keys = [(None, None), (7, None), (None, 8), (7, 8)]
    rows = [(*key, lap, ms, stamp) for key in keys for lap, ms in ((1, 0.0), (1, -0.0), (2, 0.0), (None, None), (None, None))]
    laps = spark.createDataFrame(rows, "raceId long, driverId long, lap int, milliseconds double, ingestion_date timestamp").repartition(3)
    found = [(r.race_id, r.driver_id, r.lap) for r in silver_from_feed(FEEDS["lap_times"], laps).collect()]
    blank = (None, None, None)
    assert sorted(found, key=str) == sorted([(*key, lap) for key in keys for lap in (1, 2, None) if (*key, lap) != blank], key=str)


def test_results_that_differ_in_a_dropped_column_are_appended_once_a_day(spark):
    from paddock.plans.silver import load_silver_day

    stamp, lake = dt.datetime(2026, 3, 1, 6, tzinfo=UTC), _lake(spark, "status")
    landed = spark.createDataFrame([(1, 7, status, stamp) for status in (1, 1, 11)], "resultId long, raceId long, statusId int, ingestion_date timestamp")
    for _ in range(2):
        assert load_silver_day(lake, bronze_from_feed(FEEDS["results"], landed), "results", stamp.date()).count() == 2
    assert lake.read("silver", "results").count() == 2


def test_inventory_lists_every_landed_file_with_its_size(spark, tmp_path):
    spark.range(50).repartition(3).write.json(str(tmp_path / "results" / "2026"))
    (tmp_path / "races").mkdir()
    (tmp_path / "races" / "empty.csv").write_text("")
    (tmp_path / "races" / "a b é.csv").write_text("raceId\n1\n")
    files = [os.path.join(at, name) for at, _, names in os.walk(tmp_path) for name in names if name[0] not in "._"]
    want = {name: os.path.getsize(name) for name in files if os.path.getsize(name)}
    found = inventory(spark, str(tmp_path)).collect()
    assert {r.path.removeprefix("file:"): r[1] for r in found} == want and len(found) == len(want) == 4
    assert all(r[2] is not None for r in found)


def test_csv_fields_stay_columns_and_only_unknown_ones_go_into_the_map(spark):
    text = spark.createDataFrame([("1", "x", "more")], "raceId string, lap string, extra string")
    records = csv_records(text, FEEDS["lap_times"])
    assert records.select("raceId", "lap", "m").first() == ("1", "x", {"extra": "more"})
    row = typed_with_rescue(records, FEEDS["lap_times"]).first()
    assert (row.raceId, row.lap, row[RESCUE_MAP]) == (1, None, {"extra": "more", "lap": "x"})
