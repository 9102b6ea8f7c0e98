"""Byte-pair piece models compiled to a finite-state transducer.

A piece model merges the best-scored neighbours of a text until none can merge.  The result
can be told from neighbouring pieces alone: a sequence of pieces is the encoding of its text
exactly if each piece may follow the one before it, that is, if the two of them encode to themselves.
Every prefix of a text so has one last piece.  These are the states; an arc reads a piece and leads
to it.  Arcs are compiled when a text first needs them.

Blanks are written as spaces here; models write them as U+2581.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np

from farebox.llm.word_paths import GAP, LONGEST_WORD, WordPaths

BLANK = "▁"
CACHED_ARCS = 500_000
CACHED_WORDS = 100_000
CACHED_WAYS = 200_000
#: Texts are read together up to so many characters, so that a worker holds few chunks at a time.
CHARACTERS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class PieceModel:
    """What a model file holds: pieces by id, merge scores and the ids of single bytes."""

    pieces: list[str]
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    leading_blank: bool

    @cached_property
    def transducer(self) -> Transducer:
        """Compiled once per Python worker, which keeps it from task to task."""
        return Transducer(self)


def load_model(path: str) -> PieceModel:
    """Read a byte-pair model that leaves characters as they are and falls back to bytes."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    proto.ParseFromString(Path(path).read_bytes())
    normal, kinds = proto.normalizer_spec, proto.SentencePiece
    plain = not normal.precompiled_charsmap and not normal.remove_extra_whitespaces and normal.escape_whitespaces
    if not (plain and proto.trainer_spec.model_type == 2 and proto.trainer_spec.byte_fallback):
        raise ValueError(f"{path} isn't a byte-pair model with byte fallback and identity normalisation")
    if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
        raise ValueError(f"{path} has user-defined pieces")
    texts = [p.piece.replace(BLANK, " ") for p in proto.pieces]
    words = {t: i for i, (t, p) in enumerate(zip(texts, proto.pieces, strict=True)) if p.type == kinds.NORMAL}
    return PieceModel(
        pieces=texts,
        scores={t: proto.pieces[i].score for t, i in words.items()},
        ids=words,
        byte_ids=[i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE],
        leading_blank=normal.add_dummy_prefix,
    )


def portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in order, in lists of about ``CHARACTERS_AT_ONCE`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHARACTERS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


class Transducer:
    """Reads a text and knows the last piece of every prefix.

    An arc emits the tokens of the piece it reads.  Characters that no piece holds are emitted as
    bytes and lead back to the start, state 0.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.alphabet = set("".join(model.ids))
        # Characters may merge to pieces without being pieces themselves; their states follow the ids.
        apart = sorted(self.alphabet - set(model.ids))
        self.names = [*model.pieces, *apart]
        self.known = model.ids | {c: len(model.pieces) + k for k, c in enumerate(apart)}
        heads = sorted({t[:k] for t in self.known for k in range(len(t) + 1)}, key=len)
        self.next, self.shorter, self.endings = self.automaton(heads)
        self.ways = 0
        self.courses: dict[str, tuple[bool, list[tuple[float, str, str]]]] = {}
        self.arcs = Arcs(self)
        self.words = WordPaths(self, heads)
        self.counts = Remembered(self.counts_of)
        self.ids = Remembered(self.ids_of)
        # No piece holds a blank after another character or a character outside the alphabet, so that
        # texts can be cut there and the parts be read on their own.
        inner = any(" " in t.lstrip(" ") for t in model.ids)
        self.chunks = re.compile(r"[\s\S]+" if inner or "\n" in self.alphabet else r" *[^ \n]+| +|\n")

    def automaton(self, heads: list[str]) -> tuple[list[dict[str, int]], list[int], list[list[tuple[int, int]]]]:
        """The beginnings of pieces, ``heads``, as nodes, the empty one first.

        Gives where a character leads from each, the node of its longest shorter ending, and the pieces of two or more
        characters that end it, longest first, as their length and state.
        """
        number = {t: i for i, t in enumerate(heads)}
        after: list[dict[str, int]] = [{} for _ in heads]
        shorter, endings = [0] * len(heads), [[] for _ in heads]
        for node, text in enumerate(heads[1:], 1):
            parent = number[text[:-1]]
            after[parent][text[-1]] = node
            link = parent
            while link:
                link = shorter[link]
                if (found := number.get(heads[link] + text[-1])) is not None:
                    shorter[node] = found
                    break
            own = [(len(text), self.known[text])] if len(text) > 1 and text in self.known else []
            endings[node] = own + endings[shorter[node]]
        return after, shorter, endings

    def course(self, piece: str) -> tuple[bool, list[tuple[float, str, str]]]:
        """How a piece comes about from its characters: the best-scored neighbours merge, leftmost first.

        Gives whether one part remains, and the score, first and last part after every merge.
        """
        if (known := self.courses.get(piece)) is None:
            parts, scores, steps = list(piece), self.model.scores, [(0.0, piece[0], piece[-1])]
            while len(parts) > 1:
                best = max(range(len(parts) - 1), key=lambda k: scores.get(parts[k] + parts[k + 1], float("-inf")))
                both = parts[best] + parts[best + 1]
                if both not in scores:
                    break
                parts[best : best + 2] = [both]
                steps.append((scores[both], parts[0], parts[-1]))
            known = self.courses[piece] = len(parts) == 1, steps
        return known

    def may_follow(self, before: str | None, piece: str) -> bool:
        """Whether both come about side by side, with no merge across their border on the way."""
        whole, right = self.course(piece)
        if before is None or not whole:
            return whole
        left, scores, never = self.course(before)[1], self.model.scores, float("-inf")
        i = j = 0
        while True:
            across = scores.get(left[i][2] + right[j][1], never)
            in_left = left[i + 1][0] if i + 1 < len(left) else never
            in_right = right[j + 1][0] if j + 1 < len(right) else never
            if across > in_left and across >= in_right:
                return False
            if in_left == in_right == never:
                return True
            if in_left >= in_right:
                i += 1
            else:
                j += 1

    def led(self, node: int, char: str) -> int:
        """Where a character leads that no longer beginning has next.  The first such ways are kept."""
        at = node
        while (to := self.next[at].get(char)) is None and at:
            at = self.shorter[at]
        if self.ways < CACHED_WAYS:
            self.next[node][char] = to or 0
            self.ways += 1
        return to or 0

    def path(self, chunk: str) -> list[tuple[int, str]]:
        """States that a chunk leads through, each with the text read on the way to it, last one first."""
        known, arcs, size = self.known, self.arcs, len(self.names)
        after, endings = self.next, self.endings
        states, starts, node = [0], [0], 0
        for end, char in enumerate(chunk, 1):
            to = after[node].get(char)
            node = self.led(node, char) if to is None else to
            # The longest piece that may end here; if there is none, the character stands alone.
            for length, state in endings[node]:
                if arcs[states[end - length] * size + state]:
                    at = end - length
                    break
            else:
                at, state = end - 1, known.get(char, 0)
            states.append(state)
            starts.append(at)
        out, end = [], len(chunk)
        while end:
            out.append((states[end], chunk[starts[end] : end]))
            end = starts[end]
        return out

    def is_piece(self, state: int) -> bool:
        """Whether a state stands for a piece of the model and not for a character written as bytes."""
        return 0 < state < len(self.model.pieces)

    def count(self, chunk: str) -> int:
        """Number of tokens of a chunk: the sum of what its arcs emit."""
        return sum(1 if self.is_piece(state) else len(read.encode()) for state, read in self.path(chunk))

    def piece_ids(self, chunk: str) -> tuple[int, ...]:
        byte_ids, out, pieces = self.model.byte_ids, [], len(self.model.pieces)
        for state, read in reversed(self.path(chunk)):
            if 0 < state < pieces:
                out.append(state)
            else:
                out += [byte_ids[b] for b in read.encode()]
        return tuple(out)

    def followed(self, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, list[str]]:
        """Short chunks with their states, as ``WordPaths.follow`` gives them, and the chunks that need a path of their own.

        These are long or have characters that are written as bytes.
        """
        short = [c for c in chunks if len(c) <= LONGEST_WORD and GAP not in c]
        states, ends = self.words.follow(short)
        as_bytes = np.concatenate(([0], np.cumsum((states == 0) | (states >= len(self.model.pieces)))))[ends]
        apart = [short[i] for i in np.flatnonzero(np.diff(as_bytes))]
        return short, states, ends, apart + [c for c in chunks if len(c) > LONGEST_WORD or GAP in c]

    def ids_of(self, chunks: list[str]) -> dict[str, bytes]:
        """The piece ids of each chunk, four bytes for each."""
        short, states, ends, apart = self.followed(chunks)
        ids, cuts = states.astype(np.int32).tobytes(), (4 * ends).tolist()
        found = dict(zip(short, [ids[a:b] for a, b in pairwise(cuts)], strict=True))
        return found | {c: np.array(self.piece_ids(c), dtype=np.int32).tobytes() for c in apart}

    def counts_of(self, chunks: list[str]) -> dict[str, int]:
        """The number of tokens of each chunk."""
        short, _, ends, apart = self.followed(chunks)
        return dict(zip(short, np.diff(ends).tolist(), strict=True)) | {c: self.count(c) for c in apart}

    def prepared(self, text: str | None) -> str:
        """The text as the model reads it: blanks alike and one put in front."""
        return (" " if self.model.leading_blank else "") + text.replace(BLANK, " ") if text else ""


class Arcs(dict):
    """Whether an arc leads from one state to another, by ``from * number of states + to``.

    The first arcs are kept, up to a number of them; frequent ones come early.
    """

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, arc: int) -> bool:
        names = self.transducer.names
        before, piece = divmod(arc, len(names))
        value = self.transducer.may_follow(names[before] if before else None, names[piece])
        if len(self) < CACHED_ARCS:
            self[arc] = value
        return value


class Remembered(dict):
    """What a function gives for each chunk.  The first chunks are kept; frequent ones come early."""

    def __init__(self, function):
        self.function = function
        self.passing: list[str] = []

    def learn(self, texts: list[list[str]]) -> None:
        """Make all chunks of ``texts`` known, at least until the next call."""
        for chunk in self.passing:
            del self[chunk]
        new = list(set().union(*texts).difference(self))
        self.passing = new[max(0, CACHED_WORDS - len(self)) :]
        if new:
            self.update(self.function(new))
