"""Acyclic transducers that map phrases to counts.

A phrase is a path of words from the start state, and each arc carries the
count of the phrase that ends there.  Phrases with a common beginning share
their arcs, and equal states with a single way on, most states by far, are
stored once.  Arcs of a state are sorted by word, so that many phrases are
looked up at once by binary search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from hearth.llm.spans import spread


class Level(NamedTuple):
    """All phrases of one length in order: ``up`` is the place of each one's
    beginning in the level before, ``word`` its last word."""

    up: np.ndarray
    word: np.ndarray
    count: np.ndarray


class Transducer(NamedTuple):
    """``first[s]`` to ``first[s + 1]`` are the arcs of state ``s``.  State 0
    has none; the last one is the start."""

    words: pa.BinaryArray
    first: np.ndarray
    word: np.ndarray
    count: np.ndarray
    to: np.ndarray


def spelt(words: pa.BinaryArray) -> list[bytes]:
    """Words, which hold no line end, as a list."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(whole, b"\n")[0].as_py().split(b"\n") if len(words) else []


def _sums(key: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of each one's counts, and the place of each row's key."""
    order = np.argsort(key)
    key = key[order]
    new = np.r_[True, key[1:] != key[:-1]][: len(key)]
    starts, place = np.flatnonzero(new), np.empty(len(key), np.int64)
    place[order] = np.cumsum(new) - 1
    return key[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0], place


def _order(word: np.ndarray, count: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Arcs with the same word, count and target side by side."""
    words, counts, states = (int(x.max()) + 1 for x in (word, count, to))
    if words * counts * states < 1 << 63:
        return np.argsort((word.astype(np.int64) * counts + count) * states + to)
    return np.lexsort((to, count, word))


def from_levels(words: pa.BinaryArray, levels: list[Level]) -> Transducer:
    """Build a transducer from sorted phrases, longest first: when a state is
    made, all states that it leads to are known."""
    sizes, parts, to = [np.zeros(1, np.int64)], [], np.zeros(len(levels[-1].up), np.int64)
    made = 1
    for depth in range(len(levels) - 1, -1, -1):
        up, word, count = levels[depth]
        above = len(levels[depth - 1].up) if depth else 1
        fan = np.bincount(up, minlength=above)
        state = np.zeros(above, np.int64)
        many = np.flatnonzero(fan > 1)
        arcs = fan[up] > 1
        state[many] = made + np.arange(len(many))
        sizes.append(fan[many])
        parts.append((word[arcs], count[arcs], to[arcs]))
        made += len(many)
        one = np.flatnonzero(~arcs)
        if len(one):
            order = one[_order(word[one], count[one], to[one])]
            arc = word[order], count[order], to[order]
            new = np.ones(len(order), bool)
            new[1:] = (arc[0][1:] != arc[0][:-1]) | (arc[1][1:] != arc[1][:-1]) | (arc[2][1:] != arc[2][:-1])
            state[up[order]] = made + np.cumsum(new) - 1
            parts.append(tuple(x[new] for x in arc))
            sizes.append(np.ones(int(new.sum()), np.int64))
            made += int(new.sum())
        to = state
    word, count, to = (np.concatenate(x) for x in zip(*parts))
    return Transducer(words, np.cumsum(np.r_[0, np.concatenate(sizes)]), word, count, to)


def to_levels(t: Transducer) -> list[Level]:
    """The sorted phrases of a transducer."""
    out, state = [], np.array([len(t.first) - 2])
    while True:
        fan = t.first[state + 1] - t.first[state]
        if not fan.any():
            return out
        arcs = spread(t.first[state], fan)
        out.append(Level(np.repeat(np.arange(len(state)), fan), t.word[arcs], t.count[arcs]))
        state = t.to[arcs]


class Sum:
    """Adds up the counts of transducers.  The sum stays a list of sorted
    phrases until all are added; words are numbered anew when it is settled."""

    def __init__(self) -> None:
        self.held: list[list[Level]] = []
        self.words: list[pa.BinaryArray] = []

    def add(self, t: Transducer) -> None:
        self.held.append(to_levels(t))
        self.words.append(t.words)

    def settle(self) -> None:
        """Sum what was added so far."""
        if len(self.held) < 2:
            return
        words = pa.concat_arrays(self.words).dictionary_encode()
        number = np.split(words.indices.to_numpy(), np.cumsum([*map(len, self.words)])[:-1])
        each, levels = self.held, []
        place = [np.zeros(1, np.int64)] * len(each)
        for depth in range(max(map(len, each))):
            has = [k for k, x in enumerate(each) if depth < len(x)]
            # Places and words take 32 bits each.
            key = np.concatenate([place[k][each[k][depth].up] << 32 | number[k][each[k][depth].word] for k in has])
            distinct, total, at = _sums(key, np.concatenate([each[k][depth].count for k in has]))
            levels.append(Level(distinct >> 32, distinct & 0xFFFFFFFF, total))
            for k, part in zip(has, np.split(at, np.cumsum([len(each[k][depth].up) for k in has])[:-1])):
                place[k] = part
        self.held, self.words = [levels], [words.dictionary]

    def transducer(self, least: int = 0) -> Transducer:
        """The phrases counted at least ``least`` times, and the beginnings of
        those; phrases of one word, which name a part of the corpus, all stay."""
        self.settle()
        # Arcs are sorted by word, also if only one transducer was added.
        levels, moved = [], np.zeros(1, np.int64)
        for up, word, total in self.held[0]:
            order = np.argsort(moved[up] << 32 | word)
            levels.append(Level(moved[up][order], word[order], total[order]))
            moved = np.empty(len(order), np.int64)
            moved[order] = np.arange(len(order))
        keep = [x.count >= least for x in levels]
        keep[0][:] = True
        for depth in range(len(levels) - 1, 0, -1):
            keep[depth - 1][levels[depth].up[keep[depth]]] = True
        out = [Level(*(x[keep[0]] for x in levels[0]))]
        for depth in range(1, len(levels)):
            moved = np.cumsum(keep[depth - 1]) - 1
            up, word, total = (x[keep[depth]] for x in levels[depth])
            if not len(up):
                break
            out.append(Level(moved[up], word, total))
        used, word = np.unique(np.concatenate([x.word for x in out]), return_inverse=True)
        words = np.split(word, np.cumsum([len(x.word) for x in out])[:-1])
        return from_levels(self.words[0].take(pa.array(used)), [Level(x.up, w, x.count) for x, w in zip(out, words)])


def union(several: list[Transducer]) -> Transducer:
    """One transducer for all phrases, with their counts summed."""
    total = Sum()
    for t in several:
        total.add(t)
    return total.transducer()


class Lookup:
    """Composes many phrases at once with a transducer."""

    def __init__(self, t: Transducer):
        self.t = t
        self.arcs = np.repeat(np.arange(len(t.first) - 1), np.diff(t.first)) * len(t.words) + t.word

    def counts(self, phrases: list[list[bytes]]) -> np.ndarray:
        """The count of each phrase; 0 if the transducer does not accept it."""
        size = np.array([len(p) for p in phrases])
        words = pc.index_in(pa.array([w for p in phrases for w in p], pa.binary()), value_set=self.t.words)
        words, start = words.fill_null(-1).to_numpy().astype(np.int64), np.cumsum(size) - size
        state, count = np.full(len(phrases), len(self.t.first) - 2), np.zeros(len(phrases), np.int64)
        for depth in range(int(size.max(initial=0))):
            on = np.flatnonzero(size > depth)
            word = words[start[on] + depth]
            key = state[on] * len(self.t.words) + word
            arc = np.minimum(np.searchsorted(self.arcs, key), max(0, len(self.arcs) - 1))
            there = (word >= 0) & (self.arcs[arc] == key) if len(self.arcs) else np.zeros(len(on), bool)
            count[on] = np.where(there, self.t.count[arc], 0) if len(self.arcs) else 0
            state[on] = np.where(there, self.t.to[arc], 0) if len(self.arcs) else 0
        return count


def _planes(x: np.ndarray) -> list[np.ndarray]:
    """The lowest byte of all numbers, then the next one, as far as any number
    goes, which packs small numbers well."""
    return [(x >> 8 * k).astype(np.uint8) for k in range((int(x.max(initial=0)).bit_length() + 7) // 8)]


def _numbers(planes: np.ndarray) -> np.ndarray:
    out = np.zeros(planes.shape[1], np.int64)
    for k, plane in enumerate(planes):
        out |= plane.astype(np.int64) << 8 * k
    return out


def to_bytes(t: Transducer) -> bytes:
    ends = np.frombuffer(t.words.buffers()[1], np.int32)[t.words.offset :][: len(t.words) + 1]
    letters = memoryview(t.words.buffers()[2])[ends[0] : ends[-1]]
    arrays = np.diff(ends), np.diff(t.first, prepend=0), *t[2:]
    planes = [_planes(x) for x in arrays]
    head = np.array([y for x, p in zip(arrays, planes) for y in (len(x), len(p))], "<u8")
    return zstandard.ZstdCompressor(level=1).compress(b"".join([head, *(y for p in planes for y in p), letters]))


def from_bytes(content: bytes) -> Transducer:
    content = zstandard.ZstdDecompressor().decompress(content)
    at, arrays = 80, []
    for size, planes in np.frombuffer(content, "<u8", 10).reshape(5, 2).tolist():
        arrays.append(_numbers(np.frombuffer(content, np.uint8, size * planes, at).reshape(planes, size)))
        at += size * planes
    sizes, fan, *others = arrays
    starts = np.cumsum(np.r_[0, sizes], dtype=np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(starts), pa.py_buffer(content).slice(at)])
    return Transducer(words, np.cumsum(fan), *others)
