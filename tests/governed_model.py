"""A plain sequential model of the governed commands, one command at a time.

It keeps the history as a list of row dicts and applies each command exactly
as the stored procedures describe, so it serves as the brute-force reference
for the distributed implementation.
"""

from __future__ import annotations

import json


def _blank(v):
    return "" if v is None else v


def apply_log(history: list[dict], commands: list[dict], kinds=("UPSERT", "APPROVE", "ROLLBACK")):
    rows = sorted((dict(r, _new=False) for r in history), key=lambda r: (r["effective_from_ts"] is None, r["effective_from_ts"]))
    audit, rejects, outcomes = [], [], []
    seen = set()
    counter = 0
    required = {
        "UPSERT": ("location_id", "zone_name", "borough", "actor"),
        "APPROVE": ("sk_zone_id", "actor"),
        "ROLLBACK": ("location_id", "target_version", "actor"),
    }

    def reject(c, reason):
        rejects.append(dict({k: c[k] for k in c}, reject_reason=reason))

    def insert(c, name, borough, sz, version, rollback_of):
        nonlocal counter
        counter += 1
        rows.append(
            {
                "sk_zone_id": f"new-{counter}",
                "zone_bk_location_id": c["location_id"],
                "zone_name": name,
                "borough": borough,
                "service_zone": sz,
                "version": version,
                "effective_from_ts": c["at_ts"],
                "effective_to_ts": None,
                "is_current": True,
                "created_at": c["at_ts"],
                "created_by": c["actor"],
                "updated_at": c["at_ts"],
                "updated_by": c["actor"],
                "approved_at": None,
                "approved_by": None,
                "approval_reason": None,
                "change_reason": c["reason"],
                "rollback_of_version": rollback_of,
                "_new": True,
            }
        )

    def close(row, c):
        row.update(effective_to_ts=c["at_ts"], is_current=False, updated_at=c["at_ts"], updated_by=c["actor"])

    def log(c, key, action, details):
        audit.append({"record_bk": str(key), "action": action, "actor": c["actor"], "reason": c["reason"], "at_ts": c["at_ts"], "details": details})

    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        kind = c["command"]
        if kind in ("UPSERT", "APPROVE", "ROLLBACK") and kind not in kinds:
            continue
        if kind not in required and set(kinds) != {"UPSERT", "APPROVE", "ROLLBACK"}:
            continue
        if kind in required and any(c[f] is None for f in required[kind]):
            reject(c, "null_field")
            continue
        if kind not in required:
            reject(c, "unknown_command")
            continue
        if kind == "APPROVE":
            hit = [r for r in rows if r["sk_zone_id"] == c["sk_zone_id"]]
            if not hit:
                reject(c, "unknown_sk")
                continue
            for r in hit:
                r.update(approved_at=c["at_ts"], approved_by=c["actor"], approval_reason=c["reason"], updated_at=c["at_ts"], updated_by=c["actor"])
                log(c, r["zone_bk_location_id"], "APPROVE", {"approved_version": r["version"], "sk": r["sk_zone_id"]})
            continue
        key = c["location_id"]
        current = [r for r in rows if r["zone_bk_location_id"] == key and r["is_current"]]
        if kind == "UPSERT":
            if len(current) > 1:
                reject(c, "ambiguous_current")
                continue
            if not current:
                insert(c, c["zone_name"], c["borough"], c["service_zone"], 1, None)
                log(c, key, "UPSERT", {"created_version": 1})
                outcomes.append(("create", c["seq"], 1))
                continue
            cur = current[0]
            if cur["zone_name"] == c["zone_name"] and cur["borough"] == c["borough"] and _blank(cur["service_zone"]) == _blank(c["service_zone"]):
                cur.update(updated_at=c["at_ts"], updated_by=c["actor"])
                outcomes.append(("touch", c["seq"], cur["version"]))
                continue
            if c["at_ts"] < cur["effective_from_ts"]:
                reject(c, "late_command")
                continue
            close(cur, c)
            insert(c, c["zone_name"], c["borough"], c["service_zone"], cur["version"] + 1, None)
            log(c, key, "UPSERT", {"closed_version": cur["version"], "new_version": cur["version"] + 1})
            outcomes.append(("change", c["seq"], cur["version"]))
            continue
        # ROLLBACK
        if not current:
            reject(c, "no_current")
            continue
        if len(current) > 1:
            reject(c, "ambiguous_current")
            continue
        targets = [r for r in rows if r["zone_bk_location_id"] == key and r["version"] == c["target_version"]]
        if not targets:
            reject(c, "no_target")
            continue
        cur, target = current[0], targets[-1]
        if c["at_ts"] < cur["effective_from_ts"]:
            reject(c, "late_command")
            continue
        close(cur, c)
        insert(c, target["zone_name"], target["borough"], target["service_zone"], cur["version"] + 1, c["target_version"])
        log(c, key, "ROLLBACK", {"from_version": cur["version"], "to_target_version": c["target_version"], "new_version": cur["version"] + 1})
        outcomes.append(("rollback", c["seq"], cur["version"]))
    return rows, audit, rejects, outcomes


def comparable_history(rows: list[dict], original_sks: set) -> list[tuple]:
    """History rows with generated surrogate keys blanked, as sortable tuples."""
    out = []
    for r in rows:
        r = {k: v for k, v in r.items() if not k.startswith("_")}
        if r["sk_zone_id"] not in original_sks:
            r["sk_zone_id"] = "<new>"
        out.append(tuple(sorted(r.items(), key=lambda kv: kv[0])))
    return sorted(out, key=repr)


def comparable_audit(rows: list[dict]) -> list[tuple]:
    out = []
    for r in rows:
        d = r["details"] if isinstance(r["details"], dict) else json.loads(r["details"])
        out.append((r["record_bk"], r["action"], r["actor"], r["reason"], r["at_ts"], tuple(sorted(d.items()))))
    return sorted(out, key=repr)
