"""Paths of many short words through a piece transducer, found side by side.

All words stand in one array of letters, apart by a gap that no piece spans.  First the pieces that lie in them are
found, by letting every position follow the beginnings of pieces.  Then the last piece of every prefix is settled, for
one length of prefix after the other in all words at once.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from farebox.llm.pieces import Transducer

GAP = "\n"
LONGEST_WORD = 40


def narrowest(most: int) -> type:
    """The narrower type for numbers up to ``most``: look-ups then touch half the memory."""
    return np.int32 if most < np.iinfo(np.int32).max else np.int64


class Places:
    """Finds numbers in a sorted array.  A table of hashes gives most places at once; only crowded slots need a search."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        self.shift = np.uint64(64 - max(10, int(np.log2(len(numbers))) + 3))
        slots = self.slots(numbers)
        self.table = np.full(1 << (64 - int(self.shift)), len(numbers) - 1, dtype=np.int32)
        self.table[slots] = np.arange(len(numbers))
        self.crowded = np.bincount(slots, minlength=len(self.table)) > 1

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        return ((numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each wanted number and whether it is there."""
        slots = self.slots(wanted)
        at = self.table[slots]
        there = self.numbers[at] == wanted
        unsure = np.flatnonzero(self.crowded[slots] & ~there)
        if len(unsure):
            at[unsure] = np.searchsorted(self.numbers, wanted[unsure])
            there[unsure] = self.numbers[at[unsure]] == wanted[unsure]
        return at, there


class WordPaths:
    """Follows the arcs of ``transducer``.  Words have up to ``LONGEST_WORD`` characters."""

    def __init__(self, transducer: Transducer, heads: list[str]):
        self.transducer = transducer
        known, number = transducer.known, {t: i for i, t in enumerate(heads)}
        letters = sorted(transducer.alphabet - {GAP})
        code = {c: i for i, c in enumerate(letters, 1)}
        self.codes = np.zeros(0x110000, dtype=np.int16)  # 0 for characters that no piece holds
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.width, self.kind = len(letters) + 1, narrowest(len(transducer.names) ** 2)
        self.alone = np.array([0, *(known[c] for c in letters)], dtype=self.kind)
        self.step_kind = narrowest(len(heads) * self.width)
        self.first = np.array([0, *(number[c] for c in letters)], dtype=self.step_kind)
        steps = sorted((number[t[:-1]] * self.width + code[t[-1]], i) for i, t in enumerate(heads) if len(t) > 1 and GAP not in t)
        keys, self.leads = np.array([*steps, (np.iinfo(self.step_kind).max, 0)], dtype=self.step_kind).T.copy()
        self.steps = Places(keys)
        self.whole = np.array([known.get(t, 0) for t in heads], dtype=self.kind)
        self.arcs, self.open = Places(np.array([np.iinfo(self.kind).max], dtype=self.kind)), np.array([False])

    def allowed(self, arcs: np.ndarray) -> np.ndarray:
        """Which arcs exist.  Those met before are looked up together."""
        at, met = self.arcs.find(arcs)
        out, new = self.open[at], np.flatnonzero(~met)
        if len(new):
            out[new] = [self.transducer.arcs[a] for a in arcs[new].tolist()]
        return out

    def sort_arcs(self) -> None:
        """Take over the arcs compiled since the last time, once they are a tenth more."""
        known = self.transducer.arcs
        if len(known) > 1.1 * len(self.open):
            arcs, there = np.fromiter(known, self.kind, len(known)), np.fromiter(known.values(), bool, len(known))
            order = np.argsort(arcs)
            self.arcs = Places(np.append(arcs[order], self.arcs.numbers[-1]))
            self.open = np.append(there[order], False)

    def pieces_in(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces of two or more letters in ``text``: where they end, their lengths and states."""
        start = np.flatnonzero(text)
        node, ends, lengths, states, length = self.first[text[start]], [], [], [], 1
        while len(start):
            step = node * self.step_kind(self.width) + text[start + length]
            at, on = self.steps.find(step)
            start, node, length = start[on], self.leads[at[on]], length + 1
            state = self.whole[node]
            found = state > 0
            ends.append(start[found] + length - 1)
            lengths.append(np.full(len(ends[-1]), length, dtype=np.int64))
            states.append(state[found])
        return tuple(np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in (ends, lengths, states))

    def follow(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The states of all words in a row, and where each word's begin and end among them."""
        self.sort_arcs()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = self.codes[np.frombuffer((GAP + GAP.join(words) + GAP).encode("utf-32-le"), dtype=np.uint32)]
        gaps = np.concatenate(([0], np.cumsum(sizes + 1)))
        within = np.arange(len(text)) - np.repeat(gaps, np.append(sizes + 1, 1))
        state, before = self.alone[text], np.arange(-1, len(text) - 1)
        ends, lengths, pieces = self.pieces_in(text)
        # Short prefixes come first, and for each of them its longest piece.
        turn = within[ends] * (LONGEST_WORD + 1) - lengths
        order = np.argsort(turn, kind="stable")
        ends, lengths, pieces, turn = ends[order], lengths[order], pieces[order], turn[order]
        borders = np.concatenate(([0], np.flatnonzero(np.diff(turn)) + 1, [len(turn)])).tolist()
        settled, states = np.zeros(len(text), dtype=bool), self.kind(len(self.transducer.names))
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            left = np.flatnonzero(~settled[ends[a:b]]) + a
            if len(left):
                start = ends[left] - lengths[left]
                there = self.allowed(state[start] * states + pieces[left])
                taken, at = left[there], ends[left[there]]
                state[at], before[at], settled[at] = pieces[taken], start[there], True
        used, at = np.zeros(len(text), dtype=bool), gaps[1:] - 1
        while len(at := at[within[at] > 0]):
            used[at] = True
            at = before[at]
        return state[used], np.cumsum(used)[gaps]
