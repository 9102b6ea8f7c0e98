"""A hidden Markov model of word sequences, trained on a whole corpus.

Latent states follow each other and emit words.  Frequent words are symbols of their own;
all others belong to a class by their last two letters, and a class gives each word a share by its count.
Baum-Welch re-estimates the states: every task adds up expected counts over its texts, the
sums give the next parameters.  The scaled forward recursion then gives the exact probability of a text.

Word counts cover the whole training corpus and stay distributed.  Tasks hold the counts of a fixed
number of frequent words; all other words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.arrays import SEGMENTS, segments, summed
from farebox.llm.words import coded_words
from farebox.session import cut_lineage, ship_package

CLASSES = 256
SYMBOLS = 16_384
HELD_WORDS = 262_144
STATES = 8
ROUNDS = 5
STRETCH = 512
STRETCHES_AT_ONCE = 2048
TEXTS_AT_ONCE = 1000
EXTRA = 0.1
PRIOR = 100.0
END = SYMBOLS + CLASSES


@dataclass(frozen=True)
class Counts:
    """Training counts: in all, of distinct tokens, of ends, of the most frequent words and by class."""

    tokens: int
    distinct: int
    ends: int
    words: np.ndarray  # hashes in ascending order
    counts: np.ndarray
    symbols: np.ndarray  # a word's own symbol, or that of its class
    class_sizes: np.ndarray  # counts plus EXTRA of the words that share a class's symbol, and of an unseen one


@dataclass(frozen=True)
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # a row per symbol, a column per state


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of distinct words, with the class in the top eight bits, the place of each word and where texts start."""
    words, places, starts = coded_words(texts)
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))
    ends = np.fromiter((xxhash.xxh3_64_intdigest(w[-2:]) for w in words), dtype=np.uint64, count=len(words))
    return (own >> np.uint64(8)) | ((ends % np.uint64(CLASSES)) << np.uint64(56)), places, starts


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over ``texts(text)``, words as hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, places, _ = hashed_words(batch.column(0))
            n = np.bincount(places, minlength=len(words)) if len(words) else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the most frequent words of ``counts(word, n)``, or all if there are no more.

    Words are first counted by the magnitude of ``n``, so that only the words wanted leave the cluster.  The lowest
    magnitude gives as large a share of its words as there is room for, chosen by their hashes.
    """
    magnitude = F.floor(16 * F.log2("n")).cast("int")
    sizes = counts.groupBy(magnitude.alias("magnitude")).agg(F.count(F.lit(1)).alias("words")).collect()
    room, lowest, share = most, -1, 0
    for row in sorted(sizes, reverse=True):
        if row["words"] > room:
            lowest, share = row["magnitude"], 1024 * room // row["words"]
            break
        room -= row["words"]
    return counts.where((magnitude > lowest) | ((magnitude == lowest) & (F.pmod("word", F.lit(1024)) < share)))


def gather_counts(counts: DataFrame, ends: int) -> Counts:
    """What tasks need of the word counts, whose size doesn't depend on the corpus."""
    kind = F.shiftrightunsigned("word", 56).cast("int")
    sizes = {r["kind"]: r for r in counts.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    top = frequent_words(counts, HELD_WORDS).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, n = top["word"].to_numpy(dtype=np.int64).view(np.uint64), top["n"].to_numpy(dtype=np.int64)
    classes = (words >> np.uint64(56)).astype(np.int64)
    symbols = np.where(np.arange(len(words)) < SYMBOLS, np.arange(len(words)), SYMBOLS + classes)
    class_sizes = np.array([(sizes[k]["n"] + EXTRA * sizes[k]["v"] if k in sizes else 0) + EXTRA for k in range(CLASSES)])
    own = slice(0, SYMBOLS)
    class_sizes -= np.bincount(classes[own], weights=n[own] + EXTRA, minlength=CLASSES)
    order = np.argsort(words)
    return Counts(
        tokens=sum(r["n"] for r in sizes.values()) + ends,
        distinct=sum(r["v"] for r in sizes.values()) + (ends > 0),
        ends=ends,
        words=words[order],
        counts=n[order],
        symbols=symbols[order],
        class_sizes=np.maximum(class_sizes, EXTRA),
    )


def _encoded(docs: DataFrame, sent) -> DataFrame:
    """Per row its symbols, the log probabilities that counts give, and the words that need a look-up."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c: Counts = sent.value
        total = np.log10(c.tokens + EXTRA * (c.distinct + 1))
        end_base = np.log10(c.ends + EXTRA) - total
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                words, places, starts = hashed_words(batch.column("text"))
                where = np.minimum(np.searchsorted(c.words, words), max(len(c.words) - 1, 0))
                held = c.words[where] == words if len(c.words) else np.zeros(len(words), dtype=bool)
                classes = (words >> np.uint64(56)).astype(np.int64)
                symbols = SYMBOLS + classes
                logs = np.zeros((len(words), 2))
                symbols[held] = c.symbols[where[held]]
                n = np.log10(c.counts[where[held]] + EXTRA)
                logs[held, 0] = n - total
                logs[held, 1] = np.where(symbols[held] < SYMBOLS, 0, n - np.log10(c.class_sizes[classes[held]]))
                sums = np.concatenate((np.zeros((1, 2)), np.cumsum(logs[places], axis=0)))
                known = np.concatenate(([0], np.cumsum(held[places])))
                rare = np.flatnonzero(~held[places])
                rare_starts = np.searchsorted(rare, starts)
                coded = symbols[places].astype(np.uint16)
                end = np.array([END], dtype=np.uint16).tobytes()
                texts = [coded[a:b].tobytes() + end for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k) for k in ("row", "doc_id", "held_out")),
                        pa.array(np.diff(starts) + 1),
                        pa.array(np.diff(known[starts]) + (c.ends > 0)),
                        pa.array(np.diff(sums[starts, 0]) + end_base),
                        pa.array(np.diff(sums[starts, 1])),
                        pa.array(texts, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(rare_starts, pa.int32()), pa.array(words[places[rare]].view(np.int64))),
                    ],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "shares", "symbols", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        encode,
        f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, shares double, "
        "symbols binary, rare array<long>",
    )


def _by_time(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of texts from long to short, all first symbols, all second ones and so on, and where each begins."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    owner_rank = np.repeat(np.arange(len(texts)), sizes[order])
    flat = np.concatenate([texts[i] for i in order])
    step = np.arange(len(flat)) - np.repeat(np.cumsum(sizes[order]) - sizes[order], sizes[order])
    starts = np.concatenate(([0], np.cumsum(np.bincount(step))))
    lined = np.empty_like(flat)
    lined[starts[step] + owner_rank] = flat
    return order, lined, starts


def log_probabilities(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Natural log probability of each sequence of symbols, by the scaled forward recursion."""
    order, lined, starts = _by_time(texts)
    out, now = np.zeros(len(texts)), None
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        now = (model.start if now is None else now[: b - a] @ model.moves) * model.emits[lined[a:b]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        out[: b - a] += np.log(scale)
    result = np.empty(len(texts))
    result[order] = out
    return result


def expected_counts(texts: list[np.ndarray], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often states are expected to start, to follow each other and to emit each symbol."""
    _, lined, starts = _by_time(texts)
    emitted = model.emits[lined]
    ahead, scales = np.empty_like(emitted), np.empty(len(lined))
    spans = list(zip(starts[:-1], starts[1:], strict=True))
    for k, (a, b) in enumerate(spans):
        before = model.start if not k else ahead[spans[k - 1][0] : spans[k - 1][0] + b - a] @ model.moves
        now = before * emitted[a:b]
        scales[a:b] = now.sum(axis=1)
        ahead[a:b] = now / scales[a:b, None]
    moves, behind, found = np.zeros_like(model.moves), np.ones((0, len(model.start))), np.empty_like(emitted)
    for k in range(len(spans) - 1, -1, -1):
        a, b = spans[k]
        if k + 1 < len(spans):
            c, d = spans[k + 1]
            weighed = emitted[c:d] * behind / scales[c:d, None]
            moves += ahead[a : a + d - c].T @ weighed
            behind = weighed @ model.moves.T
        behind = np.concatenate((behind, np.ones((b - a - len(behind), len(model.start)))))
        found[a:b] = ahead[a:b] * behind
    emits = np.stack([np.bincount(lined, weights=found[:, s], minlength=END + 1) for s in range(len(model.start))], axis=1)
    return found[: starts[1]].sum(axis=0), moves * model.moves, emits


def first_model(shares: np.ndarray, states: int, seed: int) -> Model:
    """States that emit symbols by their share in the corpus, each with a taste of its own, and tend to last."""
    draw = np.random.default_rng(seed)
    emits = shares[:, None] * np.exp(draw.normal(0, 0.5, (len(shares), states)))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))


def _next_model(encoded: DataFrame, model: Model, shares: np.ndarray) -> Model:
    """One round of Baum-Welch over all training texts, cut into stretches of ``STRETCH`` tokens."""
    states, sent = len(model.start), encoded.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + states + END + 1, states))

        def add(texts: list[np.ndarray]) -> None:
            start, moves, emits = expected_counts(texts, sent.value)
            total[0] += start
            total[1 : 1 + states] += moves
            total[1 + states :] += emits

        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0):
                symbols = np.frombuffer(text.as_buffer(), dtype=np.uint16)
                held += [symbols[i : i + STRETCH] for i in range(0, len(symbols), STRETCH)]
                if len(held) >= STRETCHES_AT_ONCE:
                    add(held)
                    held = []
        if held:
            add(held)
        yield segments(total.astype(np.float32), 4096)

    parts = encoded.where(~F.col("held_out")).select("symbols").mapInArrow(count, SEGMENTS)
    total = summed(parts, np.float32, (1 + states + END + 1) * states, 4096).reshape(-1, states)
    start, moves, emits = total[0] + 1, total[1 : 1 + states] + 1, total[1 + states :] + PRIOR * shares[:, None]
    sent.unpersist()
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, rounds: int = ROUNDS, seed: int = 3
) -> DataFrame:
    """Log10 probabilities of every text, learned from those for which ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one row per row of ``docs``.
    Tokens are the words, with A-Z in lower case, and one end.  ``base_score`` takes tokens as independent,
    with 0.1 added to every count; ``score`` is the hidden Markov model's.  A NULL text counts as
    empty and has only its end.  Rows are scored one by one, so ids may be NULL or repeat.  Without training texts
    all words are unseen.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        held_out.alias("held_out"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    train = rows.where(~F.col("held_out"))
    counts = cut_lineage(count_words(train))
    known = gather_counts(counts, train.count())
    encoded = cut_lineage(_encoded(rows, context.broadcast(known)))

    shares = np.zeros(END + 1)
    own = known.symbols < SYMBOLS
    shares[known.symbols[own]] = known.counts[own] + EXTRA
    shares[SYMBOLS:END], shares[END] = known.class_sizes, known.ends + EXTRA
    shares = np.maximum(shares, EXTRA) / np.maximum(shares, EXTRA).sum()
    model = first_model(shares, states, seed)
    for _ in range(rounds):
        model = _next_model(encoded, model, shares)
    final = context.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x.as_buffer(), dtype=np.uint16) for x in batch.column("symbols")]
            logs = log_probabilities(texts, final.value) / np.log(10) if texts else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(logs)], names=[*batch.schema.names[:-1], "chain"]
            )

    kept = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "base", "shares", "symbols")
    scored = kept.mapInArrow(score, kept.drop("symbols").withColumn("chain", F.lit(0.0)).schema)
    sizes = F.array(*(F.lit(float(x)) for x in known.class_sizes))
    n = F.coalesce("n", F.lit(0))
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum((n > 0).cast("long")).alias("rare_known"),
            F.sum(F.log10(n + EXTRA) - float(np.log10(known.tokens + EXTRA * (known.distinct + 1)))).alias("rare_base"),
            F.sum(F.log10(n + EXTRA) - F.log10(F.get(sizes, F.shiftrightunsigned("word", 56).cast("int")))).alias("rare_shares"),
        )
    )
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("chain") + F.col("shares") + F.coalesce("rare_shares", zero)).alias("score"),
    )
