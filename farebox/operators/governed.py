"""Governed zone history: upserts, approvals and rollbacks applied from a command log.

Commands are applied one at a time in ascending ``seq``, each to the history
left by the earlier ones.  As a Spark job this becomes:

1. Redelivered commands (same ``seq``) are dropped and commands that fail a
   row-level check (missing fields, unknown command) are rejected, vectorised.
2. Upserts and rollbacks change versions, so their outcome depends on the
   order within a key.  The history rows of the touched keys and their
   commands are shuffled by key, sorted by (key, kind, seq) and folded by a
   streaming ``mapInPandas``: it holds one key's current row and only the
   rollback targets that key's commands ask for, and emits closed rows as
   soon as they close, so memory does not grow with a key's command count.
   The log of a busy key is cut into chunks that are folded side by side
   (``command_chunks``), so one key doesn't keep one task busy.
3. Approvals never change versions.  They are resolved afterwards with joins
   on the surrogate key, and the last approval of each row is chosen with a
   ``max_by`` aggregate that combines map-side.

Surrogate keys of new versions and audit ids are hashed from (entity, key,
version or action, seq), so a rerun or a retried task writes the same keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.keys import uuid_from
from farebox.operators import command_chunks
from farebox.schemas import COMMAND_COLUMNS, GOVERNED_COLUMNS, ZONE_ENTITY
from farebox.session import cut_lineage, ensure_checkpoint_dir, ship_package

UPSERT, APPROVE, ROLLBACK = "UPSERT", "APPROVE", "ROLLBACK"
ALL_COMMANDS = (UPSERT, APPROVE, ROLLBACK)

# Required fields per command type; a NULL in any of them rejects the command.
REQUIRED_FIELDS = {
    UPSERT: ("location_id", "zone_name", "borough", "actor"),
    APPROVE: ("sk_zone_id", "actor"),
    ROLLBACK: ("location_id", "target_version", "actor"),
}

# A key with more commands than this is folded in chunks of about this size.
CHUNK_COMMANDS = 50_000

# Outcomes of folded commands.
CREATE, TOUCH, CHANGE, RESTORE = "create", "touch", "change", "rollback"

_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("etype", T.StringType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sk", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("from_us", T.LongType()),
        T.StructField("to_us", T.LongType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("created_us", T.LongType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("updated_us", T.LongType()),
        T.StructField("updated_by", T.StringType()),
        T.StructField("change_reason", T.StringType()),
        T.StructField("rollback_of_version", T.IntegerType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("closed_version", T.IntegerType()),
        T.StructField("new_version", T.IntegerType()),
        T.StructField("target_version", T.IntegerType()),
    ]
)
_FOLD_FIELDS = [f.name for f in _FOLD_SCHEMA.fields]

# Kinds of rows in the folded stream, in the order they are sorted within a key.
_WANTED, _HISTORY, _COMMAND = 0, 1, 2


@dataclass
class GovernedResult:
    """Outputs of one application of a command log."""

    history: DataFrame
    audit: DataFrame
    rejects: DataFrame
    outcomes: DataFrame


def _blank(v):
    return "" if v is None else v


def _same(a: dict, name, borough, service_zone) -> bool:
    return a["zone_name"] == name and a["borough"] == borough and _blank(a["service_zone"]) == _blank(service_zone)


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


class _KeyFold:
    """Sequential application of one key's upserts and rollbacks, or of one chunk of them."""

    def __init__(self, key: int, chunk: int):
        self.key = key
        self.chunk = chunk
        self.wanted: dict[int, dict | None] = {}
        self.current: dict | None = None
        self.current_count = 0
        self.out: list[dict] = []

    # -- stream rows ---------------------------------------------------
    def want(self, version: int) -> None:
        self.wanted[int(version)] = None

    def history_row(self, r) -> None:
        attrs = {"zone_name": r.zone_name, "borough": r.borough, "service_zone": _none(r.service_zone)}
        v = int(r.version)
        if v in self.wanted:
            self.wanted[v] = attrs
        if bool(r.is_current):
            self.current_count += 1
            self.current = {
                "existing": True,
                "sk": r.sk_zone_id,
                "version": v,
                "from_us": int(r.from_us),
                "touched": False,
                **attrs,
            }

    def command(self, r) -> None:
        seq, at, actor = int(r.seq), int(r.at_us), r.actor
        if r.command == UPSERT:
            self._upsert(seq, at, actor, r)
        else:
            self._rollback(seq, at, actor, r)

    # -- commands ------------------------------------------------------
    def _reject(self, seq: int, reason: str) -> None:
        self.out.append({"etype": "outcome", "key": self.key, "seq": seq, "outcome": "reject:" + reason})

    def _upsert(self, seq, at, actor, r) -> None:
        name, borough, sz = r.zone_name, r.borough, _none(r.service_zone)
        if self.current_count > 1:
            return self._reject(seq, "ambiguous_current")
        cur = self.current
        if cur is None:
            self._open(seq, at, actor, r.reason, name, borough, sz, 1, None)
            self.out.append({"etype": "outcome", "key": self.key, "seq": seq, "outcome": CREATE, "version": 1})
            return
        if _same(cur, name, borough, sz):
            cur.update(touched=True, updated_us=at, updated_by=actor, last_seq=seq)
            self.out.append({"etype": "outcome", "key": self.key, "seq": seq, "outcome": TOUCH, "version": cur["version"]})
            return
        if at < cur["from_us"]:
            return self._reject(seq, "late_command")
        closed = cur["version"]
        self._close(seq, at, actor)
        self._open(seq, at, actor, r.reason, name, borough, sz, closed + 1, None)
        self.out.append(
            {"etype": "outcome", "key": self.key, "seq": seq, "outcome": CHANGE, "closed_version": closed, "new_version": closed + 1}
        )

    def _rollback(self, seq, at, actor, r) -> None:
        target = int(r.target_version)
        if self.current_count == 0:
            return self._reject(seq, "no_current")
        if self.current_count > 1:
            return self._reject(seq, "ambiguous_current")
        attrs = self.wanted.get(target)
        if attrs is None:
            return self._reject(seq, "no_target")
        cur = self.current
        if at < cur["from_us"]:
            return self._reject(seq, "late_command")
        closed = cur["version"]
        self._close(seq, at, actor)
        self._open(seq, at, actor, r.reason, attrs["zone_name"], attrs["borough"], attrs["service_zone"], closed + 1, target)
        self.out.append(
            {
                "etype": "outcome",
                "key": self.key,
                "seq": seq,
                "outcome": RESTORE,
                "closed_version": closed,
                "new_version": closed + 1,
                "target_version": target,
            }
        )

    # -- row changes ---------------------------------------------------
    def _open(self, seq, at, actor, reason, name, borough, sz, version, rollback_of) -> None:
        self.current = {
            "existing": False,
            "version": version,
            "zone_name": name,
            "borough": borough,
            "service_zone": sz,
            "from_us": at,
            "created_us": at,
            "created_by": actor,
            "updated_us": at,
            "updated_by": actor,
            "change_reason": reason,
            "rollback_of_version": rollback_of,
            "created_seq": seq,
            "last_seq": seq,
            "touched": True,
        }
        self.current_count = 1
        if version in self.wanted:
            self.wanted[version] = {"zone_name": name, "borough": borough, "service_zone": sz}

    def _close(self, seq, at, actor) -> None:
        cur = self.current
        cur.update(to_us=at, is_current=False, updated_us=at, updated_by=actor, last_seq=seq, touched=True)
        self._emit(cur)
        self.current = None
        self.current_count = 0

    def _emit(self, row: dict) -> None:
        if row["existing"]:
            self.out.append(
                {
                    "etype": "patch",
                    "key": self.key,
                    "sk": row["sk"],
                    "to_us": row.get("to_us"),
                    "is_current": row.get("is_current", True),
                    "updated_us": row["updated_us"],
                    "updated_by": row["updated_by"],
                    "last_seq": row["last_seq"],
                }
            )
        else:
            self.out.append(
                {
                    "etype": "new",
                    "key": self.key,
                    "seq": row["created_seq"],
                    "version": row["version"],
                    "zone_name": row["zone_name"],
                    "borough": row["borough"],
                    "service_zone": row["service_zone"],
                    "from_us": row["from_us"],
                    "to_us": row.get("to_us"),
                    "is_current": row.get("is_current", True),
                    "created_us": row["created_us"],
                    "created_by": row["created_by"],
                    "updated_us": row["updated_us"],
                    "updated_by": row["updated_by"],
                    "change_reason": row["change_reason"],
                    "rollback_of_version": row["rollback_of_version"],
                    "last_seq": row["last_seq"],
                }
            )

    def finish(self) -> list[dict]:
        if self.current is not None and self.current["touched"]:
            self._emit(self.current)
        return self.out


def fold_sorted_rows(rows: Iterable) -> Iterator[dict]:
    """Fold rows sorted by (key, chunk, kind, order) into output events.

    Rows are named tuples with the columns of the folded stream.  A key may be split
    into chunks, each with the history rows it needs.  Only one chunk's state is held
    at a time, and the events of a command leave before the next command is read.
    """
    fold: _KeyFold | None = None
    for r in rows:
        key, chunk = int(r.key), int(r.chunk)
        if fold is None or (fold.key, fold.chunk) != (key, chunk):
            if fold is not None:
                yield from fold.finish()
            fold = _KeyFold(key, chunk)
        kind = int(r.kind)
        if kind == _WANTED:
            fold.want(r.target_version)
        elif kind == _HISTORY:
            fold.history_row(r)
        else:
            fold.command(r)
            yield from fold.out
            fold.out.clear()
    if fold is not None:
        yield from fold.finish()


def _frame(events: list[dict]) -> pd.DataFrame:
    # Object columns keep Python ints, bools and None as they are, so Arrow
    # converts them to the declared nullable types without float detours.
    return pd.DataFrame({f: pd.Series([e.get(f) for e in events], dtype=object) for f in _FOLD_FIELDS})


def _fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for pdf in batches:
            yield from pdf.itertuples(index=False)

    buf: list[dict] = []
    for event in fold_sorted_rows(rows()):
        buf.append(event)
        if len(buf) >= 10_000:
            yield _frame(buf)
            buf = []
    if buf:
        yield _frame(buf)


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def _ts(c: str) -> Column:
    return F.timestamp_micros(F.col(c))


def _null_field(cmd: Column) -> Column:
    cond = F.lit(False)
    for name, fields in REQUIRED_FIELDS.items():
        missing = F.lit(False)
        for f in fields:
            missing = missing | F.col(f).isNull()
        cond = cond | ((cmd == name) & missing)
    return cond


def _entering_history(history: DataFrame, commands: DataFrame, entity: str) -> DataFrame:
    """The history rows that the chunks of busy keys start from, as if the earlier chunks had been written."""
    states = command_chunks.entering_states(
        history.join(commands.select("key").distinct(), "key", "left_semi"),
        commands.select(
            "key", "chunk", "seq", (F.col("command") == UPSERT).alias("is_upsert"), "at_us",
            "zone_name", "borough", "service_zone", "target_version",
        ),
    )
    made = uuid_from(F.lit(entity), F.col("key"), F.col("version"), F.col("created_seq"))
    return states.withColumn("sk_zone_id", F.when(F.col("created_seq").isNotNull(), made).otherwise(F.col("sk_zone_id"))).drop(
        "created_seq"
    )


def _fold(history: DataFrame, commands: DataFrame, entity: str, split: bool) -> DataFrame:
    """Shuffle history rows and commands by key and chunk, sort, and fold each in order.

    ``commands`` has a column ``chunk``, which is above 0 for some keys only if ``split``.
    """
    commands = commands.select(
        F.col("location_id").cast("int").alias("key"), "chunk", F.col("seq").cast("long"), "command",
        _micros("at_ts").alias("at_us"), "zone_name", "borough", "service_zone",
        F.col("target_version").cast("int"), "actor", "reason",
    )
    history = history.select(
        F.col("zone_bk_location_id").cast("int").alias("key"), "sk_zone_id", F.col("version").cast("int"), "zone_name",
        "borough", "service_zone", _micros("effective_from_ts").alias("from_us"), "is_current",
    )
    whole = commands.where(F.col("chunk") == 0) if split else commands
    known = history.join(whole.select("key").distinct(), "key", "left_semi").select(
        "*", F.lit(0).cast("long").alias("chunk"), F.col("from_us").alias("ord")
    )
    if split:
        known = known.unionByName(_entering_history(history, commands.where(F.col("chunk") > 0), entity))
    wanted = commands.where(F.col("command") == ROLLBACK).select("key", "chunk", "target_version").distinct()
    stream = (
        commands.select("*", F.lit(_COMMAND).alias("kind"), F.col("seq").alias("ord"))
        .unionByName(known.withColumn("kind", F.lit(_HISTORY)), allowMissingColumns=True)
        .unionByName(
            wanted.select("*", F.lit(_WANTED).alias("kind"), F.lit(0).cast("long").alias("ord")), allowMissingColumns=True
        )
    )
    ordered = stream.repartition("key", "chunk").sortWithinPartitions("key", "chunk", "kind", "ord")
    return ordered.mapInPandas(_fold_batches, _FOLD_SCHEMA)


def apply_commands(
    history: DataFrame,
    commands: DataFrame,
    kinds: Iterable[str] = ALL_COMMANDS,
    entity: str = ZONE_ENTITY,
    chunk_commands: int = CHUNK_COMMANDS,
) -> GovernedResult:
    """Apply a command log to a governed history.

    ``kinds`` restricts which command types are read from the log (the others
    are ignored, not rejected).  Returns the whole new history, the audit rows
    to append, the rejected commands with their first failing reason, and one
    outcome row per distinct command.  Keys with more than ``chunk_commands``
    commands are spread over several tasks; the result doesn't depend on it.

    The fold runs once, eagerly: its events are checkpointed into the shared
    checkpoint folder, which cuts the lineage (a lost executor does not force
    a re-fold) and lets every output read the same events without holding
    them in memory.
    """
    kinds = tuple(kinds)
    ship_package(commands.sparkSession)
    ensure_checkpoint_dir(commands.sparkSession)
    cmds = commands.select(*COMMAND_COLUMNS).dropDuplicates(["seq"])
    if set(kinds) != set(ALL_COMMANDS):
        cmds = cmds.where(F.col("command").isin(*kinds))
    static_reason = (
        F.when(_null_field(F.col("command")), F.lit("null_field"))
        .when(~F.col("command").isin(*ALL_COMMANDS) | F.col("command").isNull(), F.lit("unknown_command"))
    )
    cmds = cmds.withColumn("_static", static_reason)
    static_rejects = cmds.where(F.col("_static").isNotNull())
    valid = cmds.where(F.col("_static").isNull())

    versioning = valid.where(F.col("command").isin(UPSERT, ROLLBACK))
    busy = command_chunks.busy_keys(
        commands.where(F.col("command").isin(*({UPSERT, ROLLBACK} & set(kinds)))), chunk_commands
    )
    split = not busy.isEmpty()
    if split:
        # Chunks are read twice and must find the same commands both times.
        numbered = cut_lineage(command_chunks.number_chunks(versioning, busy))
    else:
        numbered = versioning.withColumn("chunk", F.lit(0).cast("long"))
    folded = cut_lineage(_fold(history, numbered, entity, split))

    new_rows = folded.where(F.col("etype") == "new").select(
        uuid_from(F.lit(entity), F.col("key"), F.col("version"), F.col("seq")).alias("sk_zone_id"),
        F.col("key").alias("zone_bk_location_id"),
        "zone_name",
        "borough",
        "service_zone",
        "version",
        _ts("from_us").alias("effective_from_ts"),
        _ts("to_us").alias("effective_to_ts"),
        "is_current",
        _ts("created_us").alias("created_at"),
        "created_by",
        _ts("updated_us").alias("updated_at"),
        "updated_by",
        F.lit(None).cast("timestamp").alias("approved_at"),
        F.lit(None).cast("string").alias("approved_by"),
        F.lit(None).cast("string").alias("approval_reason"),
        "change_reason",
        "rollback_of_version",
        F.col("seq").alias("_created_seq"),
        "last_seq",
    )
    # A version that stays current over several chunks is patched by each; the last patch holds.
    patch = F.struct("to_us", "is_current", "updated_us", "updated_by", "last_seq")
    patches = (
        folded.where(F.col("etype") == "patch")
        .groupBy(F.col("sk").alias("sk_zone_id"))
        .agg(F.max_by(patch, "last_seq").alias("_patch"))
    )
    unpatched = history.select(
        *GOVERNED_COLUMNS, F.lit(None).cast("long").alias("_created_seq"), F.lit(None).cast("long").alias("last_seq")
    ).unionByName(new_rows)
    patched_values = {
        "effective_to_ts": _ts("_patch.to_us"),
        "is_current": F.col("_patch.is_current"),
        "updated_at": _ts("_patch.updated_us"),
        "updated_by": F.col("_patch.updated_by"),
        "last_seq": F.col("_patch.last_seq"),
    }
    has_patch = F.col("_patch").isNotNull()
    rows = unpatched.join(patches, "sk_zone_id", "left").select(
        *[
            F.when(has_patch, patched_values[c]).otherwise(F.col(c)).alias(c) if c in patched_values else F.col(c)
            for c in unpatched.columns
        ]
    )

    # Approvals: resolve the surrogate key against every row, old or new.
    approvals = valid.where(F.col("command") == APPROVE)
    index = rows.select(
        F.col("sk_zone_id").alias("_sk"),
        F.col("zone_bk_location_id").alias("_key"),
        F.col("version").alias("_version"),
        "_created_seq",
    )
    resolved = approvals.join(index, approvals["sk_zone_id"] == index["_sk"], "left")
    known = F.col("_sk").isNotNull() & (F.col("_created_seq").isNull() | (F.col("_created_seq") < F.col("seq")))
    resolved = resolved.withColumn("_known", known)
    accepted_approvals = resolved.where(F.col("_known"))
    unknown_sk = resolved.where(~F.col("_known")).select(*COMMAND_COLUMNS).dropDuplicates(["seq"])

    last_approval = accepted_approvals.groupBy("sk_zone_id").agg(
        F.max_by(F.struct("seq", "at_ts", "actor", "reason"), "seq").alias("_a")
    )
    approved = rows.join(last_approval, "sk_zone_id", "left")
    has_a = F.col("_a").isNotNull()
    a_wins = has_a & (F.col("last_seq").isNull() | (F.col("_a.seq") > F.col("last_seq")))
    final_cols = []
    for c in GOVERNED_COLUMNS:
        if c == "approved_at":
            final_cols.append(F.when(has_a, F.col("_a.at_ts")).otherwise(F.col(c)).alias(c))
        elif c == "approved_by":
            final_cols.append(F.when(has_a, F.col("_a.actor")).otherwise(F.col(c)).alias(c))
        elif c == "approval_reason":
            final_cols.append(F.when(has_a, F.col("_a.reason")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            final_cols.append(F.when(a_wins, F.col("_a.at_ts")).otherwise(F.col(c)).alias(c))
        elif c == "updated_by":
            final_cols.append(F.when(a_wins, F.col("_a.actor")).otherwise(F.col(c)).alias(c))
        else:
            final_cols.append(F.col(c))
    new_history = approved.select(*final_cols)

    # Outcomes of every distinct command.
    fold_out = folded.where(F.col("etype") == "outcome").select(
        "seq", "outcome", "version", "closed_version", "new_version", "target_version"
    )
    cmd_outcomes = valid.where(F.col("command").isin(UPSERT, ROLLBACK)).join(fold_out.drop("target_version"), "seq", "left")
    approval_outcomes = resolved.select(
        *COMMAND_COLUMNS,
        F.when(F.col("_known"), F.lit("approve")).otherwise(F.lit("reject:unknown_sk")).alias("outcome"),
        F.col("_version").alias("version"),
        F.lit(None).cast("int").alias("closed_version"),
        F.lit(None).cast("int").alias("new_version"),
        F.col("_key").alias("_approved_key"),
    ).dropDuplicates(["seq"])
    outcomes = (
        cmd_outcomes.select(*COMMAND_COLUMNS, "outcome", "version", "closed_version", "new_version", F.lit(None).cast("int").alias("_approved_key"))
        .unionByName(approval_outcomes)
        .unionByName(
            static_rejects.select(
                *COMMAND_COLUMNS,
                F.concat(F.lit("reject:"), F.col("_static")).alias("outcome"),
                F.lit(None).cast("int").alias("version"),
                F.lit(None).cast("int").alias("closed_version"),
                F.lit(None).cast("int").alias("new_version"),
                F.lit(None).cast("int").alias("_approved_key"),
            )
        )
    )

    rejects = outcomes.where(F.col("outcome").startswith("reject:")).select(
        *COMMAND_COLUMNS, F.substring_index(F.col("outcome"), ":", -1).alias("reject_reason")
    )
    audit = audit_rows(outcomes, entity)
    return GovernedResult(history=new_history, audit=audit, rejects=rejects, outcomes=outcomes)


def audit_rows(outcomes: DataFrame, entity: str = ZONE_ENTITY) -> DataFrame:
    """One audit row per effective create, change, approval and rollback."""
    o = F.col("outcome")
    action = (
        F.when(o.isin(CREATE, CHANGE), F.lit(UPSERT))
        .when(o == RESTORE, F.lit(ROLLBACK))
        .when(o == "approve", F.lit(APPROVE))
    )
    # An approval is recorded under the key of the row it approves, whatever
    # else the command carries.
    key = F.when(o == "approve", F.col("_approved_key")).otherwise(F.col("location_id"))
    details = (
        F.when(o == CREATE, F.to_json(F.struct(F.lit(1).alias("created_version"))))
        .when(o == CHANGE, F.to_json(F.struct(F.col("closed_version"), F.col("new_version"))))
        .when(
            o == RESTORE,
            F.to_json(
                F.struct(
                    F.col("closed_version").alias("from_version"),
                    F.col("target_version").alias("to_target_version"),
                    F.col("new_version"),
                )
            ),
        )
        .when(o == "approve", F.to_json(F.struct(F.col("version").alias("approved_version"), F.col("sk_zone_id").alias("sk"))))
    )
    return (
        outcomes.where(action.isNotNull())
        .select(
            uuid_from(F.lit(entity), key, action, F.col("seq")).alias("audit_id"),
            F.lit(entity).alias("entity"),
            key.cast("string").alias("record_bk"),
            action.alias("action"),
            "actor",
            "reason",
            "at_ts",
            details.alias("details"),
        )
    )


def upsert_outcomes(result: GovernedResult, outcome: str) -> DataFrame:
    """Accepted upserts of one outcome (create, touch or change), with the command's fields."""
    o = result.outcomes.where((F.col("command") == UPSERT) & (F.col("outcome") == outcome))
    if outcome == CREATE:
        return o.select("seq", "location_id", F.lit(1).alias("version"), "zone_name", "borough", "service_zone", "actor", "at_ts")
    if outcome == TOUCH:
        return o.select("seq", "location_id", "version", "actor", "at_ts")
    return o.select(
        "seq", "location_id", "closed_version", "new_version", "zone_name", "borough", "service_zone", "actor", "at_ts"
    )
