"""Cutting the command log of a busy key into chunks that are applied side by side.

What a command does depends on the key's current version, so the commands of a
key follow each other.  A change however leaves a state of its own: whatever was
current before, afterwards the changing command's attributes and time are.  So a
chunk of the log can be worked out before the state in which it is entered is known:

1. Every chunk marks its *chain*: the commands that change the version if the first
   one does.  The chain starts anew after each rollback, since that restores
   attributes from outside the chunk.  Chunks do this in parallel.
2. One pass per key goes over its chunks in order.  In each it looks for the first
   command that changes the entering state, and from the first such command on the
   chain it follows the chain, without looking at single commands.  The pass holds one
   chunk and the versions that rollbacks ask for, and tells each chunk its entering state.
3. With that state in place of the key's history, each chunk is applied like the
   whole log of an ordinary key.

Rollbacks are taken one by one in the second pass, so a key that is mostly rolled
back gains less than one that is mostly upserted.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.enrich import bounded_broadcast

# Kinds of rows that the pass over a key's chunks reads, in their order within a key.
WANTED, HISTORY, CHUNK = 0, 1, 2

_CHAIN_SCHEMA = (
    "key int, chunk long, seqs array<long>, times array<long>, targets array<int>, attributes array<int>, "
    "chain array<boolean>, names array<string>, boroughs array<string>, service_zones array<string>"
)
_CHAIN_COLUMNS = [f.split()[0] for f in _CHAIN_SCHEMA.split(", ")]
_ENTERING_SCHEMA = (
    "key int, chunk long, ord long, sk_zone_id string, created_seq long, version int, zone_name string, "
    "borough string, service_zone string, from_us long, is_current boolean"
)
_ENTERING_COLUMNS = [f.split()[0] for f in _ENTERING_SCHEMA.split(", ")]


def busy_keys(commands: DataFrame, chunk_commands: int) -> DataFrame:
    """Keys with more than ``chunk_commands`` commands, and the range of ``seq`` that a chunk of each covers.

    Chunks are equal ranges of ``seq``; they hold like numbers of commands when a key's
    commands are spread evenly over the log.
    """
    per_key = commands.where(F.col("location_id").isNotNull() & F.col("seq").isNotNull()).groupBy("location_id")
    counted = per_key.agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    chunks = F.ceil(F.col("n") / chunk_commands)
    return counted.where(F.col("n") > chunk_commands).select(
        "location_id", "first_seq", F.ceil((F.col("last_seq") - F.col("first_seq") + 1) / chunks).alias("width")
    )


def number_chunks(commands: DataFrame, busy: DataFrame) -> DataFrame:
    """Add ``chunk``: from 1 on for the commands of busy keys, 0 for all others."""
    numbered = commands.join(bounded_broadcast(busy), "location_id", "left")
    chunk = F.floor((F.col("seq") - F.col("first_seq")) / F.col("width")) + 1
    return numbered.withColumn("chunk", F.coalesce(chunk, F.lit(0)).cast("long")).drop("first_seq", "width")


def _compared(attributes: tuple) -> tuple:
    """Attributes as commands compare them: no service zone equals an empty one."""
    name, borough, service_zone = attributes
    return name, borough, service_zone or ""


def mark_chain(chunk: pd.DataFrame) -> pd.DataFrame:
    """One row for a chunk: its commands as arrays, each distinct set of attributes once, and its chain."""
    chunk = chunk.sort_values("seq")
    numbers: dict[tuple, int] = {}
    attributes, chain = [], []
    held = None
    columns = (chunk[c] for c in ("is_upsert", "at_us", "zone_name", "borough", "service_zone"))
    for is_upsert, at, name, borough, service_zone in zip(*columns):
        if not is_upsert:
            attributes.append(-1)
            chain.append(False)
            held = None
            continue
        values = (name, borough, None if pd.isna(service_zone) else service_zone)
        attributes.append(numbers.setdefault(values, len(numbers)))
        changes = held is None or (at >= held[1] and _compared(values) != held[0])
        chain.append(changes)
        if changes:
            held = _compared(values), at
    names, boroughs, service_zones = zip(*numbers) if numbers else ((), (), ())
    row = [
        chunk["key"].iloc[0], chunk["chunk"].iloc[0], chunk["seq"].tolist(), chunk["at_us"].tolist(),
        chunk["target_version"].fillna(0).astype("int64").tolist(), attributes, chain,
        list(names), list(boroughs), list(service_zones),
    ]
    return pd.DataFrame([row], columns=_CHAIN_COLUMNS)


class _Chunk:
    """The arrays of one chunk, with attributes numbered so that equal numbers compare as equal."""

    def __init__(self, row):
        self.seqs, self.times, self.targets = (np.asarray(a, dtype="int64") for a in (row.seqs, row.times, row.targets))
        self.attributes = np.asarray(row.attributes, dtype="int64")
        self.chain = np.flatnonzero(np.asarray(row.chain, dtype=bool))
        self.values = list(zip(row.names, row.boroughs, row.service_zones))
        self.numbers: dict[tuple, int] = {}
        equal = [self.numbers.setdefault(_compared(v), i) for i, v in enumerate(self.values)]
        # Rollbacks have no attributes (-1) and take the last entry.
        self.compared = np.asarray([*equal, -1], dtype="int64")[self.attributes]
        self.rollbacks = np.flatnonzero(self.attributes < 0).tolist()

    def first_change(self, start: int, stop: int, attributes: tuple, from_us: int) -> int | None:
        """The first upsert in the range that changes a version with these attributes and this start."""
        same = self.numbers.get(_compared(attributes), -1)
        size = 32
        while start < stop:
            end = min(start + size, stop)
            hits = np.flatnonzero((self.times[start:end] >= from_us) & (self.compared[start:end] != same))
            if hits.size:
                return start + int(hits[0])
            start, size = end, size * 2
        return None


class _KeyPass:
    """The state of one key on the way through its chunks."""

    def __init__(self, key: int):
        self.key = key
        self.wanted: list[int] = []
        self.known: dict[int, tuple] = {}
        self.current: list[dict] = []

    def history_row(self, r) -> None:
        attributes = (r.zone_name, r.borough, None if pd.isna(r.service_zone) else r.service_zone)
        self._remember(int(r.version), attributes)
        # Two current rows already make every command ambiguous; more add nothing.
        if r.is_current and len(self.current) < 2:
            self.current.append(
                {"sk_zone_id": r.sk_zone_id, "version": int(r.version), "attributes": attributes, "from_us": int(r.from_us)}
            )

    def _remember(self, version: int, attributes: tuple) -> None:
        at = bisect_left(self.wanted, version)
        if at < len(self.wanted) and self.wanted[at] == version:
            self.known[version] = attributes

    def entering(self, chunk: _Chunk, number: int) -> Iterator[tuple]:
        """The current version, then the earlier versions that the chunk's rollbacks name."""
        for c in self.current:
            yield (
                self.key, number, 0, c.get("sk_zone_id"), c.get("created_seq"), c["version"], *c["attributes"], c["from_us"], True
            )
        for version in np.unique(chunk.targets[chunk.rollbacks]).tolist():
            if version in self.known:
                yield (self.key, number, 1, None, None, version, *self.known[version], 0, False)

    def follow(self, chunk: _Chunk) -> None:
        if len(self.current) > 1:
            return
        start = 0
        for stop in [*chunk.rollbacks, len(chunk.seqs)]:
            self._upserts(chunk, start, stop)
            if stop < len(chunk.seqs):
                self._rollback(chunk, stop)
            start = stop + 1

    def _open(self, chunk: _Chunk, at: int, version: int, attributes: tuple) -> None:
        self.current = [
            {"created_seq": int(chunk.seqs[at]), "version": version, "attributes": attributes, "from_us": int(chunk.times[at])}
        ]
        self._remember(version, attributes)

    def _upserts(self, chunk: _Chunk, start: int, stop: int) -> None:
        if start < stop and not self.current:
            self._open(chunk, start, 1, chunk.values[chunk.attributes[start]])
            start += 1
        while start < stop:
            (current,) = self.current
            at = chunk.first_change(start, stop, current["attributes"], current["from_us"])
            if at is None:
                return
            joined = int(np.searchsorted(chunk.chain, at))
            if joined < len(chunk.chain) and chunk.chain[joined] == at:
                changes = chunk.chain[joined : np.searchsorted(chunk.chain, stop)]
                before = current["version"]
                made = slice(bisect_right(self.wanted, before), bisect_right(self.wanted, before + len(changes)))
                for version in self.wanted[made]:
                    self.known[version] = chunk.values[chunk.attributes[changes[version - before - 1]]]
                last = int(changes[-1])
                self._open(chunk, last, before + len(changes), chunk.values[chunk.attributes[last]])
                return
            self._open(chunk, at, current["version"] + 1, chunk.values[chunk.attributes[at]])
            start = at + 1

    def _rollback(self, chunk: _Chunk, at: int) -> None:
        attributes = self.known.get(int(chunk.targets[at]))
        if self.current and attributes is not None and chunk.times[at] >= self.current[0]["from_us"]:
            self._open(chunk, at, self.current[0]["version"] + 1, attributes)


def _pass_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    state = None
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            if state is None or state.key != r.key:
                state = _KeyPass(int(r.key))
            if r.kind == WANTED:
                state.wanted.append(int(r.version))
            elif r.kind == HISTORY:
                state.history_row(r)
            else:
                chunk = _Chunk(r)
                rows.extend(state.entering(chunk, int(r.ord)))
                state.follow(chunk)
        yield pd.DataFrame(rows, columns=_ENTERING_COLUMNS, dtype=object)


def entering_states(history: DataFrame, commands: DataFrame) -> DataFrame:
    """The versions that each chunk of a busy key has to know: the current one and those its rollbacks name.

    ``history`` has the columns ``key, sk_zone_id, version, zone_name, borough, service_zone,
    from_us, is_current`` and ``commands`` the columns ``key, chunk, seq, is_upsert, at_us,
    zone_name, borough, service_zone, target_version``, both of busy keys only.  Versions that
    the log itself made have a ``created_seq`` instead of an ``sk_zone_id``.
    """
    chains = commands.groupBy("key", "chunk").applyInPandas(mark_chain, _CHAIN_SCHEMA)
    wanted = commands.where(~F.col("is_upsert")).select("key", F.col("target_version").alias("version")).distinct()
    rows = (
        chains.withColumnRenamed("chunk", "ord")
        .withColumn("kind", F.lit(CHUNK))
        .unionByName(
            wanted.select("*", F.lit(WANTED).alias("kind"), F.col("version").cast("long").alias("ord")), allowMissingColumns=True
        )
        .unionByName(history.select("*", F.lit(HISTORY).alias("kind"), F.col("from_us").alias("ord")), allowMissingColumns=True)
    )
    return rows.repartition("key").sortWithinPartitions("key", "kind", "ord").mapInPandas(_pass_keys, _ENTERING_SCHEMA)
