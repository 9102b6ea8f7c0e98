"""Random command logs: the distributed fold equals the sequential model."""

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators import governed
from farebox.schemas import GOVERNED_HISTORY, ZONE_COMMANDS
from tests.governed_model import apply_log, comparable_audit, comparable_history

BASE = dt.datetime(2024, 1, 1)
NAMES = ["North", "north", "North ", "South", None]
SERVICE = ["Yellow", "", None]


def _history_rows():
    # Made-up starting history: key 1 and 2 current, key 3 closed only, key 4 with two current rows.
    def row(sk, key, version, name, current, start_h, end_h=None):
        return {
            "sk_zone_id": sk, "zone_bk_location_id": key, "zone_name": name, "borough": "B", "service_zone": None,
            "version": version, "effective_from_ts": BASE + dt.timedelta(hours=start_h),
            "effective_to_ts": None if end_h is None else BASE + dt.timedelta(hours=end_h), "is_current": current,
            "created_at": BASE + dt.timedelta(hours=start_h), "created_by": "seed", "updated_at": BASE + dt.timedelta(hours=start_h),
            "updated_by": "seed", "approved_at": None, "approved_by": None, "approval_reason": None,
            "change_reason": "seed", "rollback_of_version": None,
        }

    return [
        row("h1", 1, 1, "North", True, 0),
        row("h2a", 2, 1, "South", False, 0, 5),
        row("h2b", 2, 2, "North", True, 5),
        row("h3", 3, 1, "South", False, 0, 3),
        row("h4a", 4, 1, "North", True, 0),
        row("h4b", 4, 2, "South", True, 1),
    ]


command = st.fixed_dictionaries(
    {
        "command": st.sampled_from(["UPSERT", "UPSERT", "UPSERT", "ROLLBACK", "APPROVE", "OTHER"]),
        "location_id": st.sampled_from([1, 2, 3, 4, 5, None]),
        "zone_name": st.sampled_from(NAMES),
        "service_zone": st.sampled_from(SERVICE),
        "sk_zone_id": st.sampled_from(["h1", "h2a", "h2b", "h3", "nope", None]),
        "target_version": st.sampled_from([1, 2, 3, 4, None]),
        "actor": st.sampled_from(["a", "b", None]),
        "hour": st.integers(min_value=-2, max_value=40),
    }
)


def _commands(draws):
    out = []
    for i, c in enumerate(draws):
        out.append(
            {
                "seq": i + 1,
                "at_ts": BASE + dt.timedelta(hours=c["hour"]),
                "command": c["command"],
                "location_id": c["location_id"],
                "zone_name": c["zone_name"],
                "borough": "B",
                "service_zone": c["service_zone"],
                "sk_zone_id": c["sk_zone_id"],
                "target_version": c["target_version"],
                "actor": c["actor"],
                "reason": f"r{i}",
            }
        )
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(command, min_size=1, max_size=25), st.sampled_from([1, 3, governed.CHUNK_COMMANDS]))
def test_random_logs_match_the_model(spark, draws, chunk_commands):
    _compare_with_model(spark, _commands(draws), chunk_commands)


def test_busy_key_in_chunks_matches_the_model(spark):
    # Made-up log: two thirds of the commands go to one key, mostly in order of time, with late ones and
    # rollbacks to versions that the log itself makes.
    rng = random.Random(5)
    draws = [
        {
            "command": rng.choice(["UPSERT"] * 12 + ["ROLLBACK"]),
            "location_id": rng.choice([2, 2, 2, 2, 5, 3]),
            "zone_name": rng.choice(["North", "north", "South"]),
            "service_zone": rng.choice(SERVICE),
            "sk_zone_id": None,
            "target_version": rng.randint(1, 900),
            "actor": rng.choice(["a", "b"]),
            "hour": i + rng.choice([0, 0, 0, -30, 20]),
        }
        for i in range(3000)
    ]
    _compare_with_model(spark, _commands(draws), 150)


def _compare_with_model(spark, cmds, chunk_commands):
    hist_rows = _history_rows()
    hist = spark.createDataFrame([tuple(r[f.name] for f in GOVERNED_HISTORY.fields) for r in hist_rows], GOVERNED_HISTORY)
    log = spark.createDataFrame([tuple(c[f.name] for f in ZONE_COMMANDS.fields) for c in cmds], ZONE_COMMANDS)
    result = governed.apply_commands(hist, log, chunk_commands=chunk_commands)
    rows, audit, rejects, _ = apply_log(hist_rows, cmds)
    original = {r["sk_zone_id"] for r in hist_rows}
    got_hist = [r.asDict() for r in result.history.collect()]
    assert comparable_history(got_hist, original) == comparable_history(rows, original)
    got_audit = [dict(r.asDict(), details=json.loads(r["details"])) for r in result.audit.collect()]
    assert comparable_audit(got_audit) == comparable_audit(audit)
    assert sorted((r["seq"], r["reject_reason"]) for r in result.rejects.collect()) == sorted(
        (r["seq"], r["reject_reason"]) for r in rejects
    )
