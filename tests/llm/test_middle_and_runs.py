"""Fill-in-the-middle examples and periodic runs against brute force, over made-up texts with odd cases among them."""

import hashlib
import random
import re

import numpy as np

from farebox.llm import text_frames
from farebox.llm.fill_in_middle import fill_in_middle
from farebox.llm.periodic_runs import Run, find_runs, runs_of

DOCS = "doc_id long, text string, form string, runs string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS).repartition(3)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def example(doc_id, text, seed):
    """``form, prefix_chars, middle_chars, output``, cut and joined as plain strings."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    one, two, _, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text):
        return "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    first, middle, last = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if order % 100 < 50:
        return "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


def test_examples_and_restored_texts(spark, monkeypatch):
    rows = [(i, f"line {i} <S\n" * (i * 37 % 90) + "tail" * (i % 2)) for i in range(80)]
    rows += [(300, None), (301, ""), (302, "a<P>b"), (303, "\n\n"), (None, "x\ny\n"), (304, "é\r\n<S" * 20_000), (305, "one line" * 9000)]
    rows += [rows[7]] * 2
    for seed in (7, 8):
        got = fill_in_middle(frame(spark, rows), seed=seed).collect()
        wanted = sorted(((i or -1, *example(i, t or "", seed), sha(t or "")) for i, t in rows), key=str)
        assert sorted(((r["doc_id"] or -1, r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored_sha256"]) for r in got), key=str) == wanted
        assert all(r["output_sha256"] == sha(r["output"]) and r["runs"] == "y" for r in got)
    plain = fill_in_middle(frame(spark, rows), percent=0, with_output=False).collect()
    assert {(r["form"], r["output"]) for r in plain} == {("plain", None)}
    assert fill_in_middle(frame(spark, [])).count() == 0


def test_frames_are_found_and_read_from_any_line(monkeypatch):
    import zstandard

    monkeypatch.setattr(text_frames, "FRAME_CHARS", 20)
    text, unpacker = "".join(f"row {i}\n" * (i % 4) + "\n" for i in range(40)) + "end", zstandard.ZstdDecompressor()
    frames = text_frames.TextFrames.of(text, zstandard.ZstdCompressor())
    ends = [0, *(m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text))]
    assert len(frames.contents) > 5
    assert [frames.place(k, unpacker) for k in range(len(ends))] == ends
    for a, b in zip(ends, ends[9:], strict=False):
        assert "".join(frames.read(a, b, unpacker)) == text[a:b]


def brute_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(24, 3 * period) and not any((at, length) == r[:2] for r in found):
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_and_collapsed_texts(spark):
    draw, rows = random.Random(1), [(0, None), (1, ""), (2, "a " * 23), (3, "a " * 24), (4, "x " + "a b " * 12 + "a a " * 20), (5, "A a " * 12)]
    for i in range(6, 250):
        words = []
        for _ in range(draw.randrange(1, 6)):
            base = [draw.choice("abcdefgh"[: draw.randrange(1, 9)]) for _ in range(draw.randrange(1, 40))]
            words += base * draw.choice((1, draw.randrange(1, 9))) + base[: draw.randrange(len(base))]
        rows.append((i, "  ".join(words)))
    got = {r["doc_id"]: r for r in find_runs(frame(spark, rows + rows[:9])).collect()}
    for i, text in rows:
        words = (text or "").split()
        wanted = brute_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == wanted
        kept = [w for k, w in enumerate(words) if not any(a + p <= k < a + n for a, n, p in wanted)]
        assert (got[i]["n_words"], got[i]["collapsed"]) == (len(words), " ".join(kept))
    assert find_runs(frame(spark, [])).count() == 0


def test_very_long_runs():
    assert runs_of(np.zeros(100_000, dtype=np.int64)) == [Run(0, 100_000, 1)]
    words = np.random.default_rng(1).integers(0, 9, 30_000)
    assert Run(0, 90_000, 30_000) in runs_of(np.tile(words, 3))
