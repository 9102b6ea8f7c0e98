"""Exact, line and near duplicates against brute force, over made-up rows with odd cases among them."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import exact_dedup, line_dedup, near_sets, ngram_join, sketch_join
from farebox.llm.count_tree import CountTree, least_overlap
from farebox.llm.cuckoo import CuckooFilter
from farebox.llm.graph import connected_components

DOCS = "doc_id long, text string, n_docs string, hash string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


@pytest.mark.parametrize("hash_text", [exact_dedup.content_hash, lambda t: F.char_length(t)])
def test_equal_texts_keep_the_smallest_id_even_if_hashes_collide(spark, hash_text):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "b\na"), (1, None), (2, ""), (7, "é" * 5000), (None, "c d"), (8, "c d"), (3, "a\tb")]
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(frame(spark, rows), hash_text=hash_text).collect()}
    assert got == {
        (5, 3, 3, False), (3, 3, 3, True), (9, 9, 1, True), (1, 1, 2, True), (2, 1, 2, False), (7, 7, 1, True), (None, 8, 2, False), (8, 8, 2, True)
    }
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def test_cuckoo_filter_holds_and_forgets_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, 6000).astype(np.uint64)
    own = CuckooFilter.for_keys(4000)
    assert own.insert(keys[:4000]) and own.contains(keys[:4000]).all()
    assert own.contains(keys[4000:]).mean() < 0.01
    own.delete(keys[:2000])
    own = CuckooFilter.from_bytes(own.to_bytes())
    assert own.contains(keys[2000:4000]).all() and own.contains(keys[:2000]).mean() < 0.01


LINE = "this line is in many documents"


def kept_lines(rows, gone=()):
    held = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            key = line.strip(" \t\n\x0b\f\r").lower()
            if i is not None and i not in gone and len(key) >= 20:
                held.setdefault(key, set()).add(i)
    drops = lambda i, x: i is not None and len(h := held.get(x.strip(" \t\n\x0b\f\r").lower(), ())) >= 3 and i < max(h)
    return sorted((i or 0, "\n".join(x for x in (t or "").split("\n") if not drops(i, x))) for i, t in rows)


def test_repeated_lines_go_and_the_index_is_reversible(spark):
    rows = [(i, f"own {i}\n  {LINE.upper() if i % 2 else LINE}\t\n\nshort") for i in range(1, 6)]
    rows += [(6, None), (7, ""), (None, LINE), (8, f"{LINE}\n{LINE}"), (9, "a line that only two have\n"), (10, "a line that only two have")]
    index = line_dedup.build_index(frame(spark, rows))
    texts = lambda rows, index: sorted((r["doc_id"] or 0, r["text"]) for r in line_dedup.drop_repeated_lines(frame(spark, rows), index).collect())
    assert texts(rows, index) == kept_lines(rows)
    more = [(11, "a line that only two have"), (12, LINE)]
    grown = line_dedup.insert_documents(index, frame(spark, more))
    assert texts(rows + more, grown) == kept_lines(rows + more)
    back = line_dedup.delete_documents(grown, spark.createDataFrame([(11,), (12,)], "doc_id long"))
    assert texts(rows, back) == kept_lines(rows)
    assert sorted(map(str, back.counts.collect())) == sorted(map(str, index.counts.collect()))


def test_tree_misses_no_similar_pair():
    draw = np.random.default_rng(2)
    base = draw.poisson(3, (40, 16))
    points = np.concatenate([np.maximum(0, base + draw.integers(-1, 2, base.shape)) for _ in range(15)])
    sizes = points.sum(axis=1)
    found = {tuple(sorted(p)) for a, b in CountTree(points, sizes, 80).pairs() for p in zip(a.tolist(), b.tolist(), strict=True)}
    bound = np.minimum(points[:, None], points[None]).sum(axis=2) >= least_overlap(sizes[:, None] + sizes[None], 80)
    assert found == {(a, b) for a, b in np.argwhere(bound).tolist() if a < b}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 31)} | {k: 100 for k in range(101, 130)} | {200: 199}


def brute_components(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    up = list(range(len(rows)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        for a, b in links:
            up[a] = up[b] = min(up[a], up[b])
    least = {}
    for k, (i, _) in enumerate(rows):
        least[up[k]] = min(least.get(up[k], i), i)
    return sorted((i, len(s), least[up[k]] if s else i) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True)))


def alike(draw, families, copies, length, vocabulary):
    """Made-up texts: families that drift apart word by word."""
    for family in range(families):
        words = [f"w{draw.randrange(vocabulary)}" for _ in range(length)]
        for copy in range(copies):
            for _ in range(max(1, length // 60)):
                words[draw.randrange(length)] = f"new{copy}"
            yield family * 100 + copy, " ".join(words)


def linked(operator, spark, rows, width, percent):
    got = operator(frame(spark, rows), width=width, percent=percent)
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect())


JOINS = [ngram_join.link_documents, sketch_join.near_duplicates]


@pytest.mark.parametrize("operator", JOINS)
@pytest.mark.parametrize("chunk", [None, 3])
def test_linked_documents_match_brute_force(spark, monkeypatch, operator, chunk):
    if chunk:  # cut every group into chunks that meet pair by pair
        monkeypatch.setattr(near_sets, "CHUNK_SHINGLES", 100)
        monkeypatch.setattr(near_sets, "CHUNK_SETS", chunk)
    draw = random.Random(4)
    rows = [(9900, None), (9901, ""), (9902, "two words"), (9903, "Two  WORDS"), (9904, " x "), *alike(draw, 6, 9, 60, 500)]
    rows += [(9800, rows[5][1])] * 2
    assert linked(operator, spark, rows, 4, 85) == brute_components(rows, 4, 85)


@pytest.mark.parametrize("operator", JOINS)
def test_long_texts_and_large_groups_match_brute_force(spark, operator):
    draw = random.Random(5)
    rows = [*alike(draw, 3, 5, 7000, 3000), *((1000 + i, t) for i, t in alike(draw, 2, 60, 90, 40))]
    assert linked(operator, spark, rows, 2, 80) == brute_components(rows, 2, 80)


@pytest.mark.parametrize("comparison", [ngram_join.CountVectors(80), sketch_join.Sketches(80)])
def test_comparisons_miss_no_similar_pair_and_spare_unlike_ones(comparison):
    draw, sets = np.random.default_rng(3), []
    for size in (5, 40, 70, 300, 6000, 20_000):
        for _ in range(12):
            own = draw.integers(0, 2**63, size)
            sets += [np.unique(x.astype(np.uint64)) for x in (own, np.concatenate((own[size // 10 :], draw.integers(0, 2**63, size // 12))))]
    sizes = np.array([len(x) for x in sets])
    marks = comparison.marks(np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes))))
    groups = near_sets.Groups(np.zeros(1, np.int64), len(sets))
    wanted = {(k, k + 1) for k in range(0, len(sets), 2) if near_sets.similar(sets[k], sets[k + 1], 80)}
    for pairs in (comparison.near(sizes, marks, groups), comparison.near_whole(sets, groups)):
        found = {tuple(sorted(p)) for a, b in pairs for p in zip(a.tolist(), b.tolist(), strict=True)}
        assert len(wanted) > 60 and wanted <= found and len(found) < 2 * len(wanted)


@pytest.mark.parametrize("operator", JOINS)
def test_linking_an_empty_table(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_linking_keeps_one_python_worker_in_each_task(spark, monkeypatch):
    """Workers outlive their task with the memory they took, so that a second one burdens all later jobs."""
    plans = []

    def components(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links)

    monkeypatch.setattr(near_sets, "connected_components", components)
    text = " ".join(map(str, range(40)))
    linked_rows = ngram_join.link_documents(frame(spark, [(1, text), (2, text + " more"), (3, "unlike both")])).collect()
    assert {r["doc_id"]: r["component_id"] for r in linked_rows} == {1: 1, 2: 1, 3: 3}
    assert max(len(re.findall("MapIn|EvalPython", stage)) for plan in plans for stage in plan.split("Exchange")) == 1


def test_one_document_of_each_group_is_kept(spark):
    text = " ".join(f"river{i}" for i in range(40))
    rows = [(4, text), (2, text + " end"), (9, "other words"), (7, ""), (8, None), (None, text), (None, "no id here")]
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in sketch_join.near_duplicates(frame(spark, rows)).collect()}
    assert got == {(4, 2, False), (2, 2, True), (9, 9, True), (7, 7, True), (8, 8, True), (None, 2, False), (None, None, True)}


def test_the_hash_of_an_empty_text(spark):
    assert hashlib.sha256(b"").hexdigest() in {r["text_sha256"] for r in exact_dedup.exact_duplicates(frame(spark, [(1, None)])).collect()}


def test_marks_tell_unrelated_sets_apart():
    draw = np.random.default_rng(7)
    items = [np.sort(draw.integers(0, 2**64, 300, dtype=np.uint64)) for _ in range(400)]
    starts, sizes = np.arange(0, 300 * 401, 300), np.full(400, 300)
    comparison, groups = sketch_join.Sketches(80), near_sets.Groups(np.zeros(1, np.int64), 400)
    marks = comparison.marks(np.concatenate(items), starts)
    assert sum(len(a) for a, _ in comparison.near(sizes, marks, groups)) == 0
