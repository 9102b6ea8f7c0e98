"""Finding groups of documents whose shingle sets are similar, for operators that differ in how they compare sets.

Texts become sets of hashed shingles, and equal sets become one.  The join then has three steps:

* **Meeting.**  Of every set the smallest hashes are retained.  All sets draw alike, so that two similar
  sets share most of what they retain, and they meet at one of the rarest of those hashes.  Rareness is read from
  counters of fixed size that cover all sets; an error there costs time but no link.
* **Families.**  Sets that meet are compared by their marks, which are small.  Those that may be similar,
  directly or through others, form a family.
* **Links.**  The texts of a family are brought together and their whole sets compared.

Groups too large for a task are cut into chunks, and every two chunks meet in a task of their own.
A ``Comparison`` says what a mark is and finds the pairs, in both the second and third step.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.arrays import SEGMENTS, segments, summed
from farebox.llm.graph import connected_components, roots
from farebox.llm.words import word_hashes
from farebox.session import cut_lineage, ship_package

#: Hashes that are retained of a set, and the chance at most that two similar sets meet at none of them.
KEPT = 64
CHANCE = 1e-12
COUNTERS = 1 << 20
SEGMENT = 1 << 12
TEXTS_AT_ONCE = 500
CHUNK_SETS = 20_000
CHUNK_SHINGLES = 4_000_000
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class Comparison(ABC):
    """A way to tell which sets may be similar.  ``percent`` is the least Jaccard similarity in hundredths."""

    def __init__(self, percent: int):
        self.percent = percent

    @abstractmethod
    def marks(self, items: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """What is known of each set while its items are elsewhere."""

    @abstractmethod
    def near(self, sizes: np.ndarray, marks: list[bytes], groups: Groups) -> Pairs:
        """Pairs of sets of the same group that may be similar; those that ``groups`` has connected may be left out."""

    def near_whole(self, items: list[np.ndarray], groups: Groups) -> Pairs:
        """The same, for the sets of one group whose items are at hand."""
        sizes = np.array([len(x) for x in items])
        yield from self.near(sizes, self.marks(np.concatenate(items), np.concatenate(([0], np.cumsum(sizes)))), groups)


class Groups:
    """Which sets are connected so far.  Sets that start in different blocks never are."""

    def __init__(self, starts: np.ndarray, count: int):
        self.starts, self.ends = starts, np.append(starts[1:], count)
        self.block = np.repeat(np.arange(len(starts)), self.ends - starts)
        self.labels = np.arange(count)

    def merge(self, a: int, b: int) -> None:
        x, y = self.labels[a], self.labels[b]
        if x != y:
            own = self.labels[self.starts[self.block[a]] : self.ends[self.block[a]]]
            own[own == max(x, y)] = min(x, y)

    def merge_all(self, pairs: Pairs) -> None:
        for a, b in pairs:
            apart = self.labels[a] != self.labels[b]
            for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
                self.merge(x, y)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link for each set that isn't the first of those it is connected with."""
        below = np.flatnonzero(self.labels != np.arange(len(self.labels)))
        return below, self.labels[below]


def _mixed(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * factor
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's start.

    A text with fewer than ``width`` words has one shingle of them all; one without words has none.
    """
    words, starts = word_hashes(texts)
    lengths = np.diff(starts)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    out = np.zeros(len(owner), dtype=np.uint64)
    for k in range(width):
        inside = first + k < starts[owner + 1]
        out = _mixed(out + _ODD[k % 4], _ODD[0])
        out[inside] ^= words[first[inside] + k]
    out, ends, sets = _mixed(out, _ODD[1]), np.concatenate(([0], np.cumsum(counts))), []
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        own = np.sort(out[start:end])
        new = np.ones(len(own), dtype=bool)
        new[1:] = own[1:] != own[:-1]
        sets.append(own[new])
    starts = np.concatenate(([0], np.cumsum([len(x) for x in sets], dtype=np.int64)))
    return np.concatenate(sets) if sets else out, starts.astype(np.int64)


def least_shared(percent: int) -> int:
    """How many of the ``KEPT`` smallest hashes of their union two similar sets share, but for ``CHANCE``."""
    p, below = percent / 100, 0.0
    for x in range(KEPT + 1):
        below += comb(KEPT, x) * p**x * (1 - p) ** (KEPT - x)
        if below > CHANCE:
            return x
    return KEPT


def meeting_hashes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many retained hashes of a set suffice, in an order common to all, to meet every similar set."""
    whole = sizes - -(-percent * sizes // 100) + 1
    drawn = np.minimum(sizes, KEPT) - least_shared(percent) + 1
    return np.where(sizes == 0, 0, np.where(100 * sizes <= percent * KEPT, whole, drawn))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _signatures(docs: DataFrame, width: int, comparison: Comparison) -> DataFrame:
    """Per document: its set's size, hash, retained hashes and mark."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            items, starts = shingle_sets(batch.column("text"), width)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(items, _ODD[3]), dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array(_mixed(sums[starts[1:]] - sums[starts[:-1]], _ODD[2]).view(np.int64)),
                    pa.array([items[a : min(b, a + KEPT)].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                    pa.array(comparison.marks(items, starts), pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "node", "kept", "mark"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, text_hash long, n_shingles long, node long, kept binary, mark binary")


def _common_levels(sets: DataFrame) -> np.ndarray:
    """For every counter, how far its hashes are above the mean, as a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            kept = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint64)
            total += np.bincount((kept % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        yield segments(total, SEGMENT)

    total = summed(sets.select("kept").mapInArrow(count, SEGMENTS), np.uint32, COUNTERS, SEGMENT)
    mean = total.mean()
    return np.log2(np.maximum(1, (total - mean) / (3 * np.sqrt(mean) + 1))).astype(np.uint8)


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """``(hash, node, size)`` for the hashes at which each set meets others."""
    levels = sets.sparkSession.sparkContext.broadcast(_common_levels(sets))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes = batch.column("size").to_numpy()
            kept = np.frombuffer(b"".join(batch.column("kept").to_pylist()), dtype=np.uint64)
            lengths = np.minimum(sizes, KEPT)
            owner = np.repeat(np.arange(len(sizes)), lengths)
            order = np.lexsort((kept, levels.value[(kept % np.uint64(COUNTERS)).astype(np.int64)], owner))
            place = np.arange(len(kept)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            order = order[place < meeting_hashes(sizes, percent)[owner]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(kept[order].view(np.int64)),
                    batch.column("node").take(pa.array(owner[order])),
                    pa.array(sizes[owner[order]]),
                ],
                names=["hash", "node", "size"],
            )

    return sets.select("node", "size", "kept").mapInArrow(choose, "hash long, node long, size long")


def _tiled(rows: DataFrame, node: Column, chunks: Column) -> DataFrame:
    """Repeat rows so that each two chunks of a group meet under one pair ``(low, high)``."""
    own = F.pmod(F.xxhash64(node), chunks)
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), chunks - 1), lambda x: F.struct(F.least(own, x).alias("low"), F.greatest(own, x).alias("high"))
    )
    return rows.withColumn("tile", F.explode(tiles)).select("*", "tile.low", "tile.high").drop("tile")


def _whole_groups(keys: list[str], work: Callable[[pd.DataFrame, np.ndarray], Iterator[pd.DataFrame]]):
    """Call ``work`` with frames of whole groups, and where groups start, from batches sorted by ``keys``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def flush(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
            values = frame[keys].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]).any(axis=1))))
            yield from work(frame.reset_index(drop=True), starts)

        for batch in batches:
            if not len(batch):
                continue
            values = batch[keys].to_numpy()
            last = int((values == values[-1]).all(axis=1).argmax())
            same = held and (held[-1][keys].iloc[-1].to_numpy() == values[-1]).all()
            if last == 0 and same:
                held.append(batch)
                continue
            ready = pd.concat([*held, batch.iloc[:last]])
            held = [batch.iloc[last:]]
            if len(ready):
                yield from flush(ready)
        if held:
            yield from flush(pd.concat(held))

    return run


def _families(sets: DataFrame, comparison: Comparison) -> DataFrame:
    """``(node, root)`` of sets that may be similar to others, directly or through others."""
    percent = comparison.percent
    by_size = Window.partitionBy("hash").orderBy("size")
    everyone = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sets of too different size can't be similar, so that a row without a neighbour of like size meets nobody.
    alike = (F.lead("size").over(by_size) * percent <= F.col("size") * 100) | (F.lag("size").over(by_size) * 100 >= F.col("size") * percent)
    met = _meetings(sets, percent).withColumns({"sets": F.count(F.lit(1)).over(everyone), "alike": alike}).where("alike")
    tiled = _tiled(met.drop("size", "alike"), F.col("node"), F.ceil(F.col("sets") / CHUNK_SETS)).drop("sets")

    def compare(frame: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        groups, nodes = Groups(starts, len(frame)), frame["node"].to_numpy()
        groups.merge_all(comparison.near(frame["size"].to_numpy(), frame["mark"].tolist(), groups))
        a, b = groups.links()
        # The same sets meet at many hashes, so that few of these links are left when they are joined up here.
        a, b = roots(nodes[a], nodes[b])
        if len(a):
            yield pd.DataFrame({"a": a, "b": b})

    keys = ["hash", "low", "high"]
    blocks = tiled.join(sets.select("node", "size", "mark"), "node").repartition(*keys).sortWithinPartitions(*keys)
    return connected_components(blocks.mapInPandas(_whole_groups(keys, compare), "a long, b long"))


def _marked(rows: DataFrame, column: str) -> np.ndarray:
    """Marks of fixed size, by the value modulo ``COUNTERS``, that tell values which can't be in ``rows``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(COUNTERS, dtype=np.uint8)
        for batch in batches:
            marks[batch.column(0).to_numpy() % COUNTERS] = 1
        yield segments(marks, SEGMENT)

    return summed(rows.select(column).mapInArrow(mark, SEGMENTS), np.uint8, COUNTERS, SEGMENT) > 0


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets have at least that Jaccard similarity."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")  # merges the two runs
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def linked(items: list[np.ndarray], comparison: Comparison) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets of a group that are similar, directly or through others."""
    groups = Groups(np.zeros(1, np.int64), len(items))
    for left, right in comparison.near_whole(items, groups):
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            if groups.labels[a] != groups.labels[b] and similar(items[a], items[b], comparison.percent):
                groups.merge(a, b)
    return groups.links()


def _links(docs: DataFrame, signatures: DataFrame, families: DataFrame, width: int, comparison: Comparison) -> DataFrame:
    """Links between the sets of each family, found by comparing them whole."""
    members = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    chosen = (
        signatures.where(F.col("n_shingles") > 0)
        .select("node", "doc_id", "text_hash", "n_shingles")
        .join(members, "node")
        .groupBy("node", "root")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("n_shingles").alias("size"))
    )
    chunks = chosen.groupBy("root").agg(F.ceil(F.sum("size") / CHUNK_SHINGLES).alias("chunks"))
    chosen = cut_lineage(chosen.join(chunks, "root").select("node", "root", "chunks", "row.*"))
    marks = docs.sparkSession.sparkContext.broadcast(_marked(chosen, "text_hash"))

    # Texts that can't be chosen are spared the join here: a filter of its own would keep a second Python worker in every task.
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in _slices(batches):
            batch = batch.filter(pa.array(marks.value[batch.column("text_hash").to_numpy() % COUNTERS]))
            packed = pa.array([packer.compress(x.encode()) for x in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), packed], names=["_id", "_hash", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.mapInArrow(pack, f"_id {kind}, _hash long, packed binary")
    own = packed.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))

    def compare(frame: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for start, end in zip(starts, [*starts[1:], len(frame)], strict=True):
            group = frame.iloc[start:end].drop_duplicates("node")
            nodes, items = group["node"].to_numpy(), []
            for at in range(0, len(group), TEXTS_AT_ONCE):
                texts = [unpacker.decompress(x).decode() for x in group["packed"].iloc[at : at + TEXTS_AT_ONCE]]
                own, ends = shingle_sets(pa.array(texts, pa.large_string()), width)
                items += [own[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            a, b = linked(items, comparison)
            if len(a):
                yield pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    keys = ["root", "low", "high"]
    tiles = _tiled(own.select("node", "root", "chunks", "packed"), F.col("node"), F.col("chunks"))
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_whole_groups(keys, compare), "a long, b long")


def link_similar(docs: DataFrame, width: int, comparison: Comparison, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``."""
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    signatures = cut_lineage(_signatures(docs, width, comparison))
    filled = signatures.where(F.col("n_shingles") > 0)
    firsts = [F.first(c).alias(n) for c, n in (("n_shingles", "size"), ("kept", "kept"), ("mark", "mark"))]
    sets = cut_lineage(filled.groupBy("node").agg(F.min("doc_id").alias("least"), *firsts))
    components = connected_components(_links(docs, signatures, _families(sets, comparison), width, comparison))
    rooted = sets.select("node", "least").join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    empty = F.col("n_shingles") == 0
    return signatures.select("doc_id", "n_shingles", "node").join(names, "node", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
