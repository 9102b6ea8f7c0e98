"""The distributed command fold against a sequential model, and the worked scenario."""

import datetime as dt
import json
import os
from collections import namedtuple

import pytest
from pyspark.sql import functions as F

from farebox.operators import governed, history
from farebox.schemas import GOVERNED_HISTORY, ZONE_COMMANDS
from farebox.sources.tables import read_table
from tests.governed_model import apply_log, comparable_audit, comparable_history

KIND_SETS = {
    "all": governed.ALL_COMMANDS,
    "upsert": (governed.UPSERT,),
    "approve": (governed.APPROVE,),
    "rollback": (governed.ROLLBACK,),
}


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("kinds", list(KIND_SETS))
@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_fold_matches_sequential_model(spark, data_root, table_set, kinds):
    base = os.path.join(data_root, table_set)
    hist = read_table(spark, base, "zone_history")
    cmds = read_table(spark, base, "zone_commands")
    result = governed.apply_commands(hist, cmds, KIND_SETS[kinds])

    hist_rows = _dicts(hist)
    rows, audit, rejects, _ = apply_log(hist_rows, _dicts(cmds), KIND_SETS[kinds])
    original = {r["sk_zone_id"] for r in hist_rows}

    assert comparable_history(_dicts(result.history), original) == comparable_history(rows, original)
    got_audit = [dict(r, details=json.loads(r["details"])) for r in _dicts(result.audit)]
    assert comparable_audit(got_audit) == comparable_audit(audit)
    got_rejects = sorted((r["seq"], r["reject_reason"]) for r in _dicts(result.rejects))
    assert got_rejects == sorted((r["seq"], r["reject_reason"]) for r in rejects)


def test_generated_keys_are_unique_and_stable(spark, small_dir):
    hist = read_table(spark, small_dir, "zone_history")
    cmds = read_table(spark, small_dir, "zone_commands")
    a = governed.apply_commands(hist, cmds)
    b = governed.apply_commands(hist, cmds)
    keys = [r[0] for r in a.history.select("sk_zone_id").collect()]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == sorted(r[0] for r in b.history.select("sk_zone_id").collect())
    ids = [r[0] for r in a.audit.select("audit_id").collect()]
    assert len(ids) == len(set(ids))


def test_splitting_the_log_gives_the_same_history(spark, small_dir):
    hist = read_table(spark, small_dir, "zone_history")
    cmds = read_table(spark, small_dir, "zone_commands")
    whole = governed.apply_commands(hist, cmds).history
    cut = cmds.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = governed.apply_commands(hist, cmds.where(F.col("seq") <= cut)).history
    second = governed.apply_commands(first, cmds.where(F.col("seq") > cut)).history
    assert whole.exceptAll(second).count() == 0 and second.exceptAll(whole).count() == 0


def _ts(h):
    return dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)


def _cmd(seq, at, command, location_id=None, zone_name=None, borough=None, service_zone=None, sk=None, target=None, actor=None, reason=None):
    return (seq, at, command, location_id, zone_name, borough, service_zone, sk, target, actor, reason)


def test_course_of_a_harbour_zone(spark):
    # A made-up zone that is opened, approved at once, moved to another borough, and moved back.
    opened = governed.apply_commands(
        spark.createDataFrame([], GOVERNED_HISTORY),
        spark.createDataFrame([_cmd(1, _ts(3), "UPSERT", 812, "Lantern Pier", "Saltmarsh", actor="ines", reason="pier opens")], ZONE_COMMANDS),
    )
    first = opened.history.first()["sk_zone_id"]
    rest = [
        _cmd(2, _ts(4), "APPROVE", sk=first, actor="tomas", reason="on the map"),
        _cmd(3, _ts(9), "UPSERT", 812, "Lantern Pier", "Northbank", actor="ines", reason="border moved"),
        _cmd(4, _ts(11), "ROLLBACK", 812, target=1, actor="tomas", reason="border kept"),
    ]
    final = governed.apply_commands(opened.history, spark.createDataFrame(rest, ZONE_COMMANDS))
    rows = final.history.orderBy("version").collect()
    assert [(r["version"], r["borough"], r["is_current"], r["approved_by"]) for r in rows] == [
        (1, "Saltmarsh", False, "tomas"), (2, "Northbank", False, None), (3, "Saltmarsh", True, None)
    ]
    assert [r["effective_to_ts"] for r in rows] == [rows[1]["effective_from_ts"], rows[2]["effective_from_ts"], None]
    assert (rows[2]["rollback_of_version"], rows[2]["created_by"]) == (1, "tomas")
    assert sorted(r["action"] for r in final.audit.collect()) == ["APPROVE", "ROLLBACK", "UPSERT"]
    window = history.history_window(final.history, "2024-01-01 04:00:00", "2024-01-01 10:00:00", "2024-02-01 00:00:00")
    assert sorted(r["version"] for r in window.collect()) == [1, 2]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_upsert_outcomes_match_sequential_model(spark, data_root, table_set):
    base = os.path.join(data_root, table_set)
    hist, cmds = read_table(spark, base, "zone_history"), read_table(spark, base, "zone_commands")
    expected = apply_log(_dicts(hist), _dicts(cmds), ("UPSERT",))[3]
    result = governed.apply_commands(hist, cmds, ("UPSERT",))
    for kind, column in ((governed.CREATE, "version"), (governed.TOUCH, "version"), (governed.CHANGE, "closed_version")):
        got = governed.upsert_outcomes(result, kind).select("seq", column).collect()
        assert sorted(map(tuple, got)) == sorted((seq, v) for k, seq, v in expected if k == kind)


def test_events_leave_before_a_key_ends():
    fields = "key chunk kind command seq at_us actor reason zone_name borough service_zone target_version"
    row = namedtuple("row", fields)
    read = []

    def log():
        for i in range(100):
            read.append(i)
            yield row(5, 0, 2, "UPSERT", i, i, "a", "r", f"name {i}", "b", None, None)

    next(governed.fold_sorted_rows(log()))
    assert len(read) <= 2


def test_an_output_folder_serves_one_log(spark, small_dir, scratch):
    from farebox.plans import governance

    cmds = spark.read.parquet(f"{small_dir}/zone_commands.parquet")
    cut = cmds.agg(F.percentile_approx("seq", 0.5)).first()[0]
    cmds.where(F.col("seq") <= cut).write.parquet(f"{scratch}/a")
    cmds.where(F.col("seq") > cut).write.parquet(f"{scratch}/b")
    hist, seen = f"{small_dir}/zone_history.parquet", f"{scratch}/seen"
    first = governance.command_apply_job(spark, hist, f"{scratch}/a", f"{scratch}/run", applied_seq_path=seen)
    before = spark.read.parquet(seen).count()
    with pytest.raises(ValueError, match="belongs to another"):
        governance.command_apply_job(spark, first["history"], f"{scratch}/b", f"{scratch}/run", applied_seq_path=seen)
    assert spark.read.parquet(seen).count() == before


def test_first_run_and_strict_run(spark, small_dir, scratch):
    from farebox.plans import governance

    rows = governance.mdm_first_run(spark, small_dir)
    per_zone = rows.groupBy("zone_bk_location_id").agg(
        F.count("*").alias("n"), F.max("version").alias("last"), F.count_if("is_current").alias("current")
    )
    assert rows.count() > 0 and per_zone.where("n != last OR current != 1").count() == 0
    outcome = governance.mdm_strict_apply(spark, small_dir).first()
    rejects = governance.mdm_rejected_commands(spark, small_dir).orderBy("seq").first()
    assert (outcome["applied"], outcome["failed_seq"], outcome["reject_reason"]) == (False, rejects["seq"], rejects["reject_reason"])
    activity = governance.mdm_actor_activity(spark, small_dir)
    assert activity.agg(F.sum("commands")).first()[0] == outcome["commands"]
    spark.createDataFrame([], ZONE_COMMANDS).write.parquet(f"{scratch}/none")
    paths = governance.command_apply_job(spark, None, f"{scratch}/none", f"{scratch}/empty", strict=True)
    assert spark.read.parquet(paths["history"]).count() == spark.read.parquet(paths["audit"]).count() == 0


def test_rejections_and_edge_commands(spark):
    # Made-up commands covering every rejection reason and the no-op paths.
    empty = spark.createDataFrame([], GOVERNED_HISTORY)
    base = governed.apply_commands(
        empty,
        spark.createDataFrame(
            [_cmd(1, _ts(5), "UPSERT", 7, "Harbor", "East", None, actor="a", reason="r")], ZONE_COMMANDS
        ),
    ).history
    # A second, hand-damaged current row makes key 8 ambiguous.
    damaged = base.unionByName(base.withColumn("zone_bk_location_id", F.lit(8))).unionByName(
        base.withColumn("zone_bk_location_id", F.lit(8)).withColumn("sk_zone_id", F.lit("dup"))
    )
    cmds = spark.createDataFrame(
        [
            _cmd(10, _ts(6), "UPSERT", 7, None, "East", actor="a"),
            _cmd(11, _ts(6), "DELETE", 7, actor="a"),
            _cmd(12, _ts(6), "APPROVE", sk="missing", actor="a"),
            _cmd(13, _ts(6), "ROLLBACK", 99, target=1, actor="a"),
            _cmd(14, _ts(6), "UPSERT", 8, "X", "Y", actor="a"),
            _cmd(15, _ts(6), "ROLLBACK", 7, target=5, actor="a"),
            _cmd(16, _ts(4), "UPSERT", 7, "Harbor North", "East", actor="a"),
            _cmd(17, _ts(6), "UPSERT", 7, "Harbor", "East", "", actor="b"),
            _cmd(17, _ts(6), "UPSERT", 7, "Harbor", "East", "", actor="b"),
            _cmd(18, _ts(7), "ROLLBACK", 7, target=1, actor="c"),
        ],
        ZONE_COMMANDS,
    )
    result = governed.apply_commands(damaged, cmds)
    reasons = {r["seq"]: r["reject_reason"] for r in result.rejects.collect()}
    assert reasons == {
        10: "null_field",
        11: "unknown_command",
        12: "unknown_sk",
        13: "no_current",
        14: "ambiguous_current",
        15: "no_target",
        16: "late_command",
    }
    key7 = {r["version"]: r for r in result.history.where("zone_bk_location_id = 7").collect()}
    # The touch (seq 17, NULL and empty service zone are equal) refreshed only the update stamp,
    # then rolling back to the current version still added version 2.
    assert key7[1]["updated_by"] == "c" and key7[1]["is_current"] is False
    assert key7[2]["zone_name"] == "Harbor" and key7[2]["rollback_of_version"] == 1 and key7[2]["is_current"]
    assert result.audit.count() == 1


def test_command_job_resumes_without_repeating_rows(spark, small_dir, scratch):
    from farebox.plans import governance

    hist = f"{small_dir}/zone_history.parquet"
    cmds = f"{small_dir}/zone_commands.parquet"
    out = f"{scratch}/run"
    first = governance.command_apply_job(spark, hist, cmds, out, applied_seq_path=f"{scratch}/seen")
    audit_rows = spark.read.parquet(first["audit"]).count()
    # Rerun in the same folder, as after a stop: nothing is added twice.
    again = governance.command_apply_job(spark, hist, cmds, out, applied_seq_path=f"{scratch}/seen")
    assert spark.read.parquet(again["audit"]).count() == audit_rows
    seqs = spark.read.parquet(again["applied_seq"])
    assert seqs.count() == seqs.distinct().count()
    # A later run on the new history skips every command already applied.
    later = governance.command_apply_job(spark, first["history"], cmds, f"{scratch}/later", first["audit"], f"{scratch}/seen")
    h1, h2 = spark.read.parquet(first["history"]), spark.read.parquet(later["history"])
    assert h1.exceptAll(h2).count() == 0 and h2.exceptAll(h1).count() == 0
    assert spark.read.parquet(later["audit"]).count() == audit_rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_applied_history_keeps_one_current_row_per_clean_key(spark, data_root, table_set):
    base = os.path.join(data_root, table_set)
    hist = read_table(spark, base, "zone_history")
    before = hist.groupBy("zone_bk_location_id").agg(F.sum(F.col("is_current").cast("int")).alias("cur_before"))
    after = governed.apply_commands(hist, read_table(spark, base, "zone_commands")).history
    per_key = after.groupBy("zone_bk_location_id").agg(F.sum(F.col("is_current").cast("int")).alias("cur_after"))
    joined = per_key.join(before, "zone_bk_location_id", "left").where(F.coalesce(F.col("cur_before"), F.lit(0)) <= 1)
    assert joined.where(F.col("cur_after") > 1).count() == 0


def test_a_refused_log_leaves_the_folder_to_the_corrected_one(spark, small_dir, scratch):
    from farebox.plans import governance

    hist, out = os.path.join(small_dir, "zone_history.parquet"), f"{scratch}/strict"
    log = read_table(spark, small_dir, "zone_commands")
    log.write.parquet(f"{scratch}/bad")
    with pytest.raises(governance.RejectedCommand):
        governance.command_apply_job(spark, hist, f"{scratch}/bad", out, strict=True)
    assert not os.path.exists(out)
    rejected = governed.apply_commands(spark.read.parquet(hist), log.where("command = 'UPSERT'")).rejects.select("location_id")
    log.where("command = 'UPSERT' AND location_id IS NOT NULL").join(rejected, "location_id", "left_anti").write.parquet(f"{scratch}/good")
    paths = governance.command_apply_job(spark, hist, f"{scratch}/good", out, strict=True)
    good = spark.read.parquet(f"{scratch}/good")
    wanted = governed.apply_commands(spark.read.parquet(hist), good)
    assert good.count() > 10 and spark.read.parquet(paths["rejects"]).count() == 0
    assert sorted(map(str, spark.read.parquet(paths["history"]).collect())) == sorted(map(str, wanted.history.collect()))


def test_months_of_activity_do_not_follow_the_session_time_zone(spark, small_dir):
    from farebox.plans import governance

    found = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(str, governance.mdm_actor_activity(spark, small_dir).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
