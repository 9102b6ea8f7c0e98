"""Removing lines that many documents repeat, with an index that documents can join and leave.

The index has three tables: postings (which document holds which line), exact reference counts
per line, and cuckoo filters of the repeated lines, one per shard of the key space.  The filters
spare most lines the exact look-up; the counts decide.  Deleting documents restores the state as if they
had never been added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.cuckoo import CuckooFilter
from farebox.session import cut_lineage, ship_package

BLANK_CHARS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARD_KEYS = 50_000
FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class LineIndex:
    """``postings(line_key, doc_id)``, ``counts(line_key, n_docs, last_doc)``, ``filters(shard, filter)``."""

    postings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_text(line: Column) -> Column:
    """What makes two lines equal: the line without outer blanks, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK_CHARS)), UPPER, LOWER)


def line_key(line: Column) -> Column:
    return F.unhex(F.md5(line_text(line)))


def line_postings(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Distinct ``(line_key, doc_id)`` of the lines with at least ``min_chars`` characters."""
    long_lines = F.filter(lines_of(F.col(text_col)), lambda x: F.char_length(line_text(x)) >= min_chars)
    return (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.explode(F.array_distinct(F.transform(long_lines, line_key))).alias("line_key"))
        .select("line_key", "doc_id")
        .distinct()
    )


def reference_counts(postings: DataFrame) -> DataFrame:
    """How many documents hold a line, and the largest id among them."""
    return postings.groupBy("line_key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _hashes(keys: pd.Series) -> np.ndarray:
    """The first eight bytes of each key."""
    return np.frombuffer(b"".join(k[:8] for k in keys), dtype=np.uint64)


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def build_filters(counts: DataFrame, shards: int, min_docs: int) -> DataFrame:
    """One cuckoo filter per shard with the lines of at least ``min_docs`` documents."""

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        keys, room = _hashes(group["line_key"]), len(group)
        while not (own := CuckooFilter.for_keys(room)).insert(keys):
            room *= 2
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "filter": [own.to_bytes()]})

    repeated = counts.where(F.col("n_docs") >= min_docs).select("line_key", _shard(F.col("line_key"), shards).alias("shard"))
    return repeated.groupBy("shard").applyInPandas(fill, "shard int, filter binary")


def build_index(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> LineIndex:
    """Index all lines of ``docs``.  Documents without an id are left out."""
    ship_package(docs.sparkSession)
    postings = cut_lineage(line_postings(docs, min_chars, id_col, text_col))
    counts = cut_lineage(reference_counts(postings))
    shards = 1 + counts.where(F.col("n_docs") >= min_docs).count() // SHARD_KEYS
    return LineIndex(postings, counts, cut_lineage(build_filters(counts, shards, min_docs)), shards, min_docs, min_chars)


def _recount(index: LineIndex, postings: DataFrame, touched: DataFrame) -> LineIndex:
    """The index over ``postings``, which differ from its own in the lines ``touched`` only."""
    postings = cut_lineage(postings)
    fresh = reference_counts(postings.join(touched, "line_key", "left_semi"))
    counts = cut_lineage(index.counts.join(touched, "line_key", "left_anti").unionByName(fresh))
    many = F.col("n_docs") >= index.min_docs
    was, now = (x.where(many).join(touched, "line_key", "left_semi").select("line_key") for x in (index.counts, counts))
    gone, come = was.join(now, "line_key", "left_anti"), now.join(was, "line_key", "left_anti")
    changes = gone.withColumn("add", F.lit(False)).unionByName(come.withColumn("add", F.lit(True)))

    def update(held: pd.DataFrame, change: pd.DataFrame) -> pd.DataFrame:
        own = CuckooFilter.from_bytes(held["filter"].iloc[0]) if len(held) else CuckooFilter.for_keys(len(change))
        fits = True
        if len(change):
            own.delete(_hashes(change.loc[~change["add"], "line_key"]))
            fits = own.insert(_hashes(change.loc[change["add"], "line_key"]))
        shard = (held if len(held) else change)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [own.to_bytes() if fits else None]})

    changes = changes.withColumn("shard", _shard(F.col("line_key"), index.shards))
    filters = cut_lineage(
        index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard int, filter binary")
    )
    if filters.where(F.col("filter").isNull()).take(1):  # a shard has outgrown its filter
        shards = 1 + counts.where(many).count() // SHARD_KEYS
        return replace(
            index, postings=postings, counts=counts, shards=shards, filters=cut_lineage(build_filters(counts, shards, index.min_docs))
        )
    return replace(index, postings=postings, counts=counts, filters=filters)


def insert_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with further documents; those whose lines it holds already change nothing."""
    more = cut_lineage(line_postings(docs, index.min_chars, id_col, text_col).join(index.postings, ["line_key", "doc_id"], "left_anti"))
    return _recount(index, index.postings.unionByName(more), more.select("line_key").distinct())


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents in ``ids(doc_id)``, as if they had never been added."""
    gone = index.postings.join(ids, "doc_id", "left_semi").select("line_key").distinct()
    return _recount(index, index.postings.join(ids, "doc_id", "left_anti").select("line_key", "doc_id"), gone)


def _passing(postings: DataFrame, index: LineIndex) -> DataFrame:
    """Postings whose line may be repeated.

    Filters of up to ``FILTER_BYTES`` in all go to every task.  Lines of shards beyond that pass
    untested, and the exact counts decide on them as on all others.
    """
    sizes = index.filters.select("shard", F.octet_length("filter").alias("size")).orderBy("shard").toLocalIterator()
    total, last = 0, -1
    for row in sizes:
        total += row["size"]
        if total > FILTER_BYTES:
            break
        last = row["shard"]
    held = {r["shard"]: bytes(r["filter"]) for r in index.filters.where(F.col("shard") <= last).collect()}
    sent = postings.sparkSession.sparkContext.broadcast((last, held))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, held = sent.value
        filters = {shard: CuckooFilter.from_bytes(data) for shard, data in held.items()}
        for rows in batches:
            keep = (rows["shard"] > last).to_numpy(copy=True)
            for shard, places in rows.groupby("shard").indices.items():
                if shard in filters:
                    keep[places] = filters[shard].contains(_hashes(rows["line_key"].iloc[places]))
            yield rows.loc[keep, ["line_key", "doc_id"]]

    sharded = postings.select("line_key", "doc_id", _shard(F.col("line_key"), index.shards).alias("shard"))
    return sharded.mapInPandas(test, postings.select("line_key", "doc_id").schema)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents of the index hold
    stays only in the document with the largest id.  Shorter and rarer lines stay, in order.  A NULL or
    empty text is one empty line.  Documents without an id, or not in the index, keep all
    lines; rows that share an id lose the same lines.  Other columns pass through.
    """
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    drops = (
        _passing(index.postings, index)
        .join(repeated, "line_key")
        .where(F.col("doc_id") < F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_drop_id"))
        .agg(F.collect_set("line_key").alias("_drop_keys"))
    )
    lines = lines_of(F.col(text_col))
    kept = F.when(F.col("_drop_keys").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_drop_keys", line_key(x)))
    )
    return (
        docs.join(drops, F.col(id_col) == F.col("_drop_id"), "left")
        .withColumns({"n_lines": F.size(lines).cast("long"), "_kept": kept})
        .withColumns({"n_dropped": F.col("n_lines") - F.size("_kept"), text_col: F.array_join("_kept", "\n")})
        .drop("_drop_id", "_drop_keys", "_kept")
    )
