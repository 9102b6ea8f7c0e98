"""Incremental trip loads: any split, order or repeat of deliveries gives the same table."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.operators import enrich, quality, trips
from farebox.plans import trip_deliveries as loads
from farebox.schemas import STAGED_COLUMNS
from farebox.sources.tables import read_table


@pytest.fixture(scope="module")
def feed(spark, data_root):
    base = f"{data_root}/sf0.001"
    return read_table(spark, base, "taxi_trips_raw"), read_table(spark, base, "zone_crosswalk"), read_table(spark, base, "zone_golden")


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_split_order_and_repeats_make_no_difference(spark, feed, scratch):
    raw, *zones = feed
    parts = [f"{scratch}/part{k}" for k in range(3)]
    for k, path in enumerate(parts):  # the deliveries overlap
        raw.where(F.pmod(F.hash("PULocationID", "tpep_pickup_datetime"), F.lit(4)).isin(k, k + 1)).write.parquet(path)
    out = f"{scratch}/load"
    counts = [loads.load_delivery_job(spark, parts[k], *zones, out) for k in (2, 1, 0, 1)]
    staged = trips.dedup_trips(trips.stage_trips(raw))
    assert sum(counts) == staged.count() and counts[3] == 0 and min(counts[:3]) > 0
    wanted = enrich.enrich_trips(trips.clean_trips(staged), enrich.resolve_golden(*zones))
    assert rows(loads.loaded_trips(spark, out)) == rows(wanted)
    failed = rows(loads.quarantined_records(spark, out).drop("failed_rules"))
    assert failed == rows(quality.failed_records(staged).drop("failed_rules"))


def test_a_stopped_run_leaves_the_table_readable_and_can_be_repeated(spark, feed, scratch, monkeypatch):
    raw, *zones = feed
    first, second, out = f"{scratch}/first", f"{scratch}/second", f"{scratch}/load"
    raw.where("PULocationID % 2 = 0").write.parquet(first)
    raw.write.parquet(second)
    loads.load_delivery_job(spark, first, *zones, out)
    before = rows(loads.loaded_trips(spark, out))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(loads.sinks, "append", stop)
        with pytest.raises(KeyboardInterrupt):
            loads.load_delivery_job(spark, second, *zones, out)
    assert rows(loads.loaded_trips(spark, out)) == before
    loads.load_delivery_job(spark, second, *zones, out)
    loads.load_delivery_job(spark, second, *zones, f"{scratch}/other")
    assert rows(loads.loaded_trips(spark, out)) == rows(loads.loaded_trips(spark, f"{scratch}/other"))


def test_a_day_is_read_from_its_own_files(spark, feed, scratch):
    raw, *zones = feed
    raw.write.parquet(f"{scratch}/raw")
    loads.load_delivery_job(spark, f"{scratch}/raw", *zones, f"{scratch}/load")
    for day in (dt.date(2024, 3, 5), dt.date(2031, 7, 1)):
        own = loads.loaded_trips(spark, f"{scratch}/load", day)
        folder = f"pickup_day={day}" if day < loads.LAST_DAY else "pickup_day=__HIVE_DEFAULT_PARTITION__"
        # Of a table read by partition, Spark lists the files that are left after pruning.
        read = {r[0] for r in own.select(F.input_file_name()).distinct().collect()}
        assert all(folder in f for f in read)
        assert own.count() == loads.loaded_trips(spark, f"{scratch}/load").where(F.to_date("pickup_ts") == F.lit(day)).count()
    plan = loads.loaded_trips(spark, f"{scratch}/load", dt.date(2024, 3, 5))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "pickup_day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_records_that_differ_in_which_value_is_missing_have_other_keys(spark):
    base = dict.fromkeys(STAGED_COLUMNS)
    made = [base | {"tip_amount": 5.0}, base | {"tolls_amount": 5.0}, base | {"tip_amount": 0.0}, base | {"tip_amount": -0.0}]
    df = spark.createDataFrame([tuple(r[c] for c in STAGED_COLUMNS) for r in made], loads._STAGED)
    keys = [tuple(r) for r in df.select(*loads.record_key()).collect()]
    assert len(set(keys[:3])) == 3 and keys[2] == keys[3]


def test_each_task_writes_a_stretch_of_time(spark, feed, scratch, monkeypatch):
    """The records of a delivery are shuffled once, by time, so that they have few files for each month."""
    raw, *zones = feed
    raw.write.parquet(f"{scratch}/raw")
    monkeypatch.setattr(loads, "RECORDS_IN_TASK", raw.count() // 8)
    loads.load_delivery_job(spark, f"{scratch}/raw", *zones, f"{scratch}/load")
    files = spark.read.parquet(f"{scratch}/load/records").where("pickup_ts IS NOT NULL").groupBy(F.input_file_name())
    spans = sorted((r[1], r[2]) for r in files.agg(F.min("pickup_ts"), F.max("pickup_ts")).collect())
    assert len(spans) >= 8 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))
