"""Stages over made-up documents whose ids are missing or repeated."""

from collections import Counter

from farebox.llm import mixing, stages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], DOCS)


def test_the_mix_repeats_rows_and_not_ids(spark):
    rows = [(None if i % 3 == 0 else i % 7, f"text{i} " + "w " * (i % 5), "ab"[i % 4 == 0]) for i in range(120)]
    rows += [(None, "same words", "b")] * 3 + [(5, "same words", "b")] * 3
    docs = frame(spark, rows).repartition(3)
    expected = Counter()
    # Texts other than the repeated ones are unique, so their sizes and ids tell what the mix takes of each source.
    for r in mixing.mix_sources(docs).collect():
        expected[r["doc_id"], r["source"], r["size"]] += r["copies"]
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    got = Counter((r["doc_id"], r["source"], len(r["text"].split())) for r in mixed.collect())
    assert got == +expected and any(i is None for i, _, _ in got)
    assert stages.mix_sources(spark, docs.limit(0), "").count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    river, bridge, tower = (" ".join(f"{name}{i}" for i in range(60)) for name in ("river", "bridge", "tower"))
    rows = [
        (1, river, "a"), (1, river, "a"), (1, river + " end", "a"),  # one of these three
        (2, river + " again", "a"), (2, bridge, "a"),  # the second is unlike all others
        (None, bridge + " end", "a"), (None, tower, "a"), (None, tower + " end", "a"),  # one of the towers
        (3, "", "a"), (3, "", "a"),  # texts without words are like nothing
    ]
    docs = frame(spark, rows)
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    got = Counter((r["doc_id"], r["text"].split("0")[0]) for r in kept.collect())
    assert got == {(1, "river"): 1, (2, "bridge"): 1, (None, "tower"): 1, (3, ""): 2}
    assert stages.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
