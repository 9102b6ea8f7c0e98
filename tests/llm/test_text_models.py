"""Tokens, pieces, fingerprints, quality, mixing, likelihoods and archives, over made-up rows."""

import base64
import hashlib
import io
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from farebox.llm import fingerprints, language_model, mixing, piece_codec, pieces, quality, token_counts, warc
from farebox.llm.queries import piece_model

ODD = [None, "", " ", "  a \n\n b", "é☃🦄 <s> </s>", "a▁b", "x" * 3000, ";\r)\r", "word " * 4000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    noise = ["".join(draw.choice("ab e\n\r;){} thing.<s>ñ\x00") for _ in range(draw.randrange(50))) for _ in range(300)]
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(ODD + noise)], "doc_id long, text string, n_tokens int")


def test_counts_and_pieces_are_those_of_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    counted = token_counts.count_tokens(docs, piece_model())
    coded = piece_codec.decode_pieces(piece_codec.encode_pieces(counted, piece_model()), piece_model())
    for r in coded.collect():
        ids = library.encode(r["text"] or "")
        assert (r["piece_ids"], r["n_tokens"], r["n_pieces"]) == (ids, len(ids), len(ids))
        assert r["decoded"] == (r["text"] or "").replace("▁", " ")
        assert (r["n_bytes"], r["over_limit"]) == (len((r["text"] or "").encode()), len(ids) > 4096)
    assert piece_codec.encode_pieces(docs.limit(0), piece_model()).count() == 0


def test_only_encoding_needs_python(docs):
    """A second Python worker beside every encoding one would double the memory they take."""
    coded = piece_codec.decode_pieces(piece_codec.encode_pieces(docs, piece_model()), piece_model())
    assert coded._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_quality_is_scored_in_portions(docs, monkeypatch):
    monkeypatch.setattr(quality, "TEXTS_AT_ONCE", 2)
    score = quality.quality_score(docs, quality.QualityModel(b"good text", b"poor text", 1.0, 0.0)).func
    assert [len(x) for x in score(iter([pa.array(["a", None, "c"])]))] == [2, 1]


def test_words_read_together_have_the_pieces_they_have_alone(monkeypatch):
    """Also when more words come than are kept, and for words too long to be read with others."""
    monkeypatch.setattr(pieces, "CACHED_WORDS", 50)
    transducer, draw = pieces.load_model(piece_model()).transducer, np.random.default_rng(5)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for _ in range(4):
        words = [" " + "".join(draw.choice(list("aeinrstéß日ᚠ😀."), draw.integers(1, 60))) for _ in range(300)]
        transducer.ids.learn([words, words[:9]])
        transducer.counts.learn([words])
        for word in words:
            ids = tuple(library.encode(word[1:]))
            assert tuple(np.frombuffer(transducer.ids[word], dtype=np.int32)) == ids == transducer.piece_ids(word)
            assert transducer.counts[word] == len(ids)


def test_long_texts_are_read_in_portions(monkeypatch):
    monkeypatch.setattr(pieces, "CHARACTERS_AT_ONCE", 5)
    assert list(pieces.portions(["", "abc", "de", "abcdefgh", "x"])) == [["", "abc", "de"], ["abcdefgh"], ["x"]]
    assert list(pieces.portions([])) == []


def test_likeness_follows_the_overlap_of_shingles(spark):
    draw, rows = random.Random(5), []
    for size in (3, 20, 100, 600):
        for _ in range(60):
            words = [f"w{draw.randrange(9999)}" for _ in range(size)]
            keep = draw.randrange(size + 1)
            rows.append((" ".join(words), " ".join(words[:keep] + [f"v{i}" for i in range(size - keep)])))
    pairs = fingerprints.add_fingerprint(fingerprints.add_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    found = pairs.select("a", "b", fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).collect()
    sets = lambda t: {tuple(w[i : i + 5]) for w in [t.split()] for i in range(max(1, len(w) - 4))}
    errors = [r["near"] - len(sets(r["a"]) & sets(r["b"])) / len(sets(r["a"]) | sets(r["b"])) for r in found]
    by_size = np.array(errors).reshape(4, 60)  # the rows keep their order
    assert (abs(by_size.mean(axis=1)) < 0.04).all() and (by_size.std(axis=1) < [0.01, 0.12, 0.07, 0.05]).all(), by_size.std(axis=1)


def test_fingerprints_of_odd_texts(docs):
    rows = fingerprints.add_fingerprint(docs).collect()
    assert all(re.fullmatch("[0-9a-f]{256}", r["fingerprint"]) for r in rows)
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] == "0" * 256 and rows[9]["fingerprint"] == rows[10]["fingerprint"]


def test_mix_meets_its_targets(spark):
    draw, rows = random.Random(6), []
    for source, size in (("a", 40), ("b", 900), ("c", 50), (None, 60), ("d", 1)):
        rows += [(len(rows) + i, "w " * draw.randrange(1, 30), source, 7) for i in range(size)]
    rows += [(9999, None, "a", 7), (9998, "", "e", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    total = sum(r["size"] for r in mixed)
    by = {r["source"]: r for r in mixed}
    assert sum(r["target"] for r in by.values()) == pytest.approx(total)
    for source, r in by.items():
        taken = sum(x["taken"] for x in mixed if x["source"] == source)
        assert r["target"] <= 3 * r["source_size"] + 1e-6 and abs(taken - r["target"]) <= 15
    shares = {s: by[s]["target"] / w for s, w in zip(["a", "b", "c", "d", "e", None], itertools.cycle((5, 2, 1))) if by[s]["target"] < 3 * by[s]["source_size"] - 1e-6}
    assert max(shares.values()) == pytest.approx(min(shares.values()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_prefers_heavy_documents(spark):
    """Weights are a column of the table; missing and negative ones count as the least weight."""
    weights = [5.0, 0.5, None, float("nan"), -1.0]
    rows = [(i, "some words", "ab"[i % 2], weights[i // 2 % 5]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")
    mixed = mixing.mix_sources(docs, weight_col="quality").where("source = 'b'").collect()
    copies = {w: [r["copies"] for r in mixed if r["doc_id"] // 2 % 5 == w] for w in range(5)}
    assert sum(map(sum, copies.values())) == pytest.approx(mixed[0]["target"] / 2, abs=1)
    # The budget holds all documents with a real weight; those with the least weight share what is left alike.
    assert min(copies[0] + copies[1]) == 1
    left = (mixed[0]["target"] / 2 - 800) / 3
    assert all(0.7 * left < sum(copies[w]) < 1.3 * left for w in (2, 3, 4))


def test_quality_tells_held_out_texts_apart(spark):
    draw = random.Random(7)
    good = lambda: " ".join(draw.choice(["the", "river", "flows", "under", "a", "stone", "bridge", "slowly."]) for _ in range(80))
    bad = lambda: " | ".join(draw.choice(["BUY", "NOW!!", "$$$", "click", "here"]) for _ in range(80))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(labelled.where("doc_id < 200"))
    scored = quality.add_quality(labelled.where("doc_id >= 200"), model).collect()
    assert np.mean([(r["score"] > 0.5) == r["label"] for r in scored]) > 0.95
    odd = quality.add_quality(spark.createDataFrame([(None,), ("",), ("x" * 200_000,)], "text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd) and odd[0]["score"] == odd[1]["score"]
    assert quality.fit_quality(labelled.limit(0)).slope == 1.0


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(8)
    shares = np.full(language_model.END + 1, 1 / (language_model.END + 1))
    model = language_model.first_model(shares, 3, 1)
    texts = [draw.integers(0, 50, n).astype(np.uint16) for n in (4, 1, 3)]
    for text, found in zip(texts, language_model.log_probabilities(texts, model), strict=True):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * np.prod([model.emits[w, s] for w, s in zip(text, path, strict=True)])
            total += p * np.prod([model.moves[a, b] for a, b in itertools.pairwise(path)])
        assert found == pytest.approx(np.log(total))
    start, moves, emits = language_model.expected_counts(texts, model)
    assert (start.sum(), moves.sum(), emits.sum()) == pytest.approx((3, 5, 8))


def test_language_model_beats_single_words_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 20)  # the other words take the way through the join
    draw = random.Random(9)
    texts = [" ".join(f"{'ab'[i % 2]}{min(draw.randrange(40), draw.randrange(40))}" for _ in range(40)) for i in range(300)] + [None, "", "unseen A1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") % 10 == 0, states=2, rounds=8).collect()
    words = [t.lower().split() if t else [] for t in texts]
    train = [w for i, ws in enumerate(words) if i % 10 for w in [*ws, "\n"]]
    n = {w: train.count(w) for w in set(train)}
    for r in rows:
        tokens = [*words[r["doc_id"]], "\n"]
        base = sum(np.log10((n.get(w, 0) + 0.1) / (len(train) + 0.1 * (len(n) + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in n for w in tokens), len(train))
        assert r["base_score"] == pytest.approx(base)
    held = [r for r in rows if r["held_out"] and r["n_tokens"] > 5]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 2 * len(held)


def test_archives_round_trip(spark, scratch):
    rows = [(4, "http://a.example/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (8, "u", ""), (3, "u", "x" * 900_000), (None, "u", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages, f"{scratch}/archives")
    got = {r["record_id"].removeprefix("urn:page:"): r for r in warc.read_archives(spark, files).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        "4": ("revisit", "urn:page:2"), "2": ("response", None), "9": ("revisit", "urn:page:8"), "8": ("response", None),
        "3": ("response", None), "": ("revisit", "urn:page:2"),
    }
    for i, _, html in rows:
        r, payload = got["" if i is None else str(i)], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r["digest_ok"] is not False
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), f"{scratch}/none")).count() == 0


def test_damaged_archives_are_refused():
    whole = warc.record_bytes("urn:page:1", "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(whole * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(whole + whole[: len(whole) // 2])))


def test_frequent_words_fill_the_room_there_is(spark):
    counts = spark.createDataFrame([(i * 7919, 1 + 1000 // (i + 1)) for i in range(5000)], "word long, n long")
    found = {r["word"]: r["n"] for r in language_model.frequent_words(counts, 2000).collect()}
    assert 1800 < len(found) < 2200
    assert {r["word"] for r in counts.where("n > 1").collect()} <= found.keys()
    assert language_model.frequent_words(counts, 5000).count() == 5000
    assert language_model.frequent_words(counts.limit(0), 10).count() == 0
