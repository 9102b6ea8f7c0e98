"""Physical plan shape: broadcast zone joins, one scan for all rates, no Python in trip plans."""

from farebox.plans import trip_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_zone_side_without_shuffling_trips(spark, small_dir):
    plan = _plan(trip_reports.trips_enriched(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_all_rule_rates_come_from_one_scan(spark, small_dir):
    plan = _plan(trip_reports.gate_quality(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_trip_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(trip_reports.trips_payment_mix(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "VendorID" not in scan and "passenger_count" not in scan


def test_enrichment_beyond_the_broadcast_bound_gives_the_same_rows(spark, odd_dir):
    from farebox.operators import enrich, trips
    from farebox.sources.tables import read_table

    clean = trips.clean_trips(trips.stage_trips(read_table(spark, odd_dir, "taxi_trips_raw")))
    zones = enrich.resolve_golden(read_table(spark, odd_dir, "zone_crosswalk"), read_table(spark, odd_dir, "zone_golden"))
    small = enrich.enrich_trips(clean, enrich.bounded_broadcast(zones))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = enrich.enrich_trips(clean, enrich.bounded_broadcast(zones, max_rows=0))
        large.write.format("noop").mode("overwrite").save()
        plan = _plan(large)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

