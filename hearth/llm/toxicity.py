"""Toxicity of texts by a small recurrent network, written in numpy.

A word enters as two vectors: one of the word itself, one that averages its
runs of ``GRAM`` letters, so that new forms of known insults are noticed.  Two
gated recurrent layers read a window of words forwards and backwards,
attention weighs their states, and the weighted sum gives the window's score.
Windows overlap and cover the whole text; the worst one speaks for it.  Long
words, such as whole sentences of scripts without spaces, enter in pieces.

Labels belong to documents, not to windows.  Training therefore asks the
network for each document's worst window and learns from that one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.quality_model import logistic_fit
from hearth.llm.samples import known_labels, labelled_sample
from hearth.llm.text import word_hashes

#: Words of a window, and how far apart windows begin.
WINDOW, STRIDE = 64, 56
#: Sizes of the vectors and states, rows of the hashed tables, and the most
#: bytes of a word; longer ones are cut into pieces that begin ``STEP`` apart.
VECTOR, STATE, ROWS, GRAM, SPELLED, STEP = 12, 12, 1 << 14, 4, 24, 12
#: Windows scored at once.
BATCH = 2048


def _gates(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def words_of(text: bytes) -> list[bytes]:
    """Words in small letters; those over ``SPELLED`` bytes as overlapping
    pieces, the last of which ends with the word."""
    words = text.lower().split()
    if max(map(len, words), default=0) <= SPELLED:
        return words
    out = []
    for w in words:
        out += [w] if len(w) <= SPELLED else [w[a : a + SPELLED] for a in (*range(0, len(w) - SPELLED, STEP), len(w) - SPELLED)]
    return out


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word, and of its letter runs; unused places are -1."""
    own = (word_hashes(words) % np.uint64(ROWS)).astype(np.int64)
    letters = np.zeros((len(words), SPELLED + 2), np.uint64)
    letters[:, 1:-1] = np.array(words, f"S{SPELLED}").view(np.uint8).reshape(len(words), SPELLED)
    size = np.minimum([len(w) for w in words], SPELLED)
    letters[:, 0] = letters[np.arange(len(words)), size + 1] = 32
    runs = np.zeros((len(words), SPELLED + 3 - GRAM), np.uint64)
    for k in range(GRAM):
        runs = runs * np.uint64(257) + letters[:, k : k + runs.shape[1]]
    rows = ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (ROWS.bit_length() - 1))).astype(np.int64)
    return own, np.where(np.arange(runs.shape[1]) < np.maximum(1, size + 3 - GRAM)[:, None], rows, -1)


def windows(count: int) -> list[int]:
    """Where the windows of a text begin; the last ends with the text."""
    return [0] if count <= WINDOW else [*range(0, count - WINDOW, STRIDE), count - WINDOW]


class Network:
    """Weights, the forward pass and its gradient."""

    def __init__(self, seed: int = 1, kind: type = np.float32):
        draw = np.random.default_rng(seed).standard_normal
        shapes = {
            "words": (ROWS, VECTOR, 0.1),
            "letters": (ROWS, VECTOR, 0.3),
            "enter": (2 * VECTOR, 6 * STATE, 0.3),
            "offset": (1, 6 * STATE, 0.0),
            "ahead": (STATE, 3 * STATE, 0.3),
            "back": (STATE, 3 * STATE, 0.3),
            "look": (2 * STATE, STATE, 0.3),
            "weigh": (STATE, 1, 0.3),
            "decide": (2 * STATE, 1, 0.3),
            "level": (1, 1, 0.0),
        }
        self.w = {name: (draw((a, b)) * scale).astype(kind) for name, (a, b, scale) in shapes.items()}

    def vectors(self, own: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Input vector of each distinct word."""
        used = runs >= 0
        letters = np.zeros((len(own), VECTOR), self.w["letters"].dtype)
        for k in range(runs.shape[1]):
            some = np.flatnonzero(used[:, k])
            letters[some] += self.w["letters"][runs[some, k]]
        return np.concatenate([self.w["words"][own], letters / used.sum(axis=1, keepdims=True).astype(letters.dtype)], axis=1)

    def _read(self, x: np.ndarray, real: np.ndarray, weights: np.ndarray, steps: Iterator[int], keep: list | None) -> np.ndarray:
        h, out = np.zeros((x.shape[1], STATE), x.dtype), np.empty((*x.shape[:2], STATE), x.dtype)
        for t in steps:
            a = h @ weights
            zr = _gates(x[t, :, : 2 * STATE] + a[:, : 2 * STATE])
            z, r, an = zr[:, :STATE], zr[:, STATE:], a[:, 2 * STATE :]
            n = np.tanh(x[t, :, 2 * STATE :] + r * an)
            if keep is not None:
                keep.append((t, h, z, r, n, an))
            new = n + z * (h - n)
            h = new if real is None else np.where(real[t][:, None], new, h)
            out[t] = h
        return out

    def forward(self, table: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of each window; ``at`` (places, windows) points into
        ``table``, the entered vectors of the distinct words; -1 is no word."""
        whole = (at >= 0).all()
        real = None if whole else at >= 0
        x, steps = table[at], range(len(at))
        ahead, back = ([], []) if keep is not None else (None, None)
        states = np.concatenate(
            [self._read(x[:, :, : 3 * STATE], real, self.w["ahead"], iter(steps), ahead), self._read(x[:, :, 3 * STATE :], real, self.w["back"], reversed(steps), back)],
            axis=2,
        )
        seen = np.tanh(states @ self.w["look"])
        e = (seen @ self.w["weigh"])[:, :, 0]
        e = np.exp((e if whole else np.where(real, e, -1e9)) - e.max(axis=0))
        share = e / np.maximum(e.sum(axis=0), 1e-30)
        pooled = (share[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep |= {"ahead": ahead, "back": back, "states": states, "seen": seen, "share": share, "pooled": pooled, "real": real}
        return (pooled @ self.w["decide"] + self.w["level"])[:, 0]

    def _unread(self, d_out: np.ndarray, real: np.ndarray, weights: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
        d_x, d_w, d_h = np.empty((*d_out.shape[:2], 3 * STATE), d_out.dtype), np.zeros_like(weights), np.zeros(d_out.shape[1:], d_out.dtype)
        for t, h, z, r, n, an in reversed(kept):
            d = d_h + d_out[t]
            new = d if real is None else np.where(real[t][:, None], d, 0)
            pn = new * (1 - z) * (1 - n * n)
            pz, pr = new * (h - n) * z * (1 - z), pn * an * r * (1 - r)
            d_a = np.concatenate([pz, pr, pn * r], axis=1)
            d_x[t] = np.concatenate([pz, pr, pn], axis=1)
            d_w += h.T @ d_a
            d_h = d - new + new * z + d_a @ weights.T
        return d_x, d_w

    def gradient(self, own: np.ndarray, runs: np.ndarray, at: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over windows."""
        w, kept = self.w, {}
        vectors = self.vectors(own, runs)
        score = self.forward(vectors @ w["enter"] + w["offset"], at, kept)
        d = ((_gates(score) - label) / len(label)).astype(score.dtype)[:, None]
        g = {"decide": kept["pooled"].T @ d, "level": d.sum(axis=0, keepdims=True)}
        d_pooled = d @ w["decide"].T
        states, share, seen = kept["states"], kept["share"], kept["seen"]
        d_share = (states * d_pooled).sum(axis=2)
        d_e = (share * (d_share - (share * d_share).sum(axis=0)))[:, :, None]
        g["weigh"] = np.einsum("tbk,tbj->kj", seen, d_e)
        d_seen = d_e * w["weigh"][:, 0] * (1 - seen * seen)
        g["look"] = np.einsum("tbk,tbj->kj", states, d_seen)
        d_states = share[:, :, None] * d_pooled + d_seen @ w["look"].T
        one, g["ahead"] = self._unread(d_states[:, :, :STATE], kept["real"], w["ahead"], kept["ahead"])
        two, g["back"] = self._unread(d_states[:, :, STATE:], kept["real"], w["back"], kept["back"])
        used = at >= 0
        d_table = np.zeros((len(own), 6 * STATE), score.dtype)
        np.add.at(d_table, at[used], np.concatenate([one, two], axis=2)[used])
        g["enter"], g["offset"] = vectors.T @ d_table, d_table.sum(axis=0, keepdims=True)
        d_vectors = d_table @ w["enter"].T
        g["words"], g["letters"] = np.zeros_like(w["words"]), np.zeros_like(w["letters"])
        np.add.at(g["words"], own, d_vectors[:, :VECTOR])
        word, place = np.nonzero(runs >= 0)
        np.add.at(g["letters"], runs[word, place], (d_vectors[:, VECTOR:] / (runs >= 0).sum(axis=1, keepdims=True))[word])
        return g

    def learn(self, g: dict[str, np.ndarray], step: int, rate: float) -> None:
        """One step of Adam."""
        if not hasattr(self, "moments"):
            self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        for name, d in g.items():
            m, v = self.moments[name]
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            self.w[name] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(d.dtype)


class ToxicityModel:
    """A network, and the curve from a text's worst window to its score."""

    def __init__(self, network: Network, curve: tuple[float, float, float] = (1.0, 0.0, 0.0)):
        self.network, self.curve = network, curve

    def worst(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The highest window score of each text, where that window begins,
        and how many windows the text has; texts without words have none."""
        split = [words_of(t) for t in texts]
        distinct = list(set().union(*split))
        score, place, many = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        if not distinct:
            return score, place, many
        w = self.network.w
        number = dict(zip(distinct, range(len(distinct))))
        table = self.network.vectors(*spell(distinct)) @ w["enter"] + w["offset"]
        spots = [(len(s) < WINDOW, k, a) for k, s in enumerate(split) if s for a in windows(len(s))]
        spots.sort()
        ids = [np.fromiter(map(number.__getitem__, s), np.int64, len(s)) for s in split]
        for k in range(0, len(spots), BATCH):
            some = spots[k : k + BATCH]
            at = np.full((len(some), WINDOW), -1, np.int64)
            for row, (_, doc, a) in zip(at, some):
                part = ids[doc][a : a + WINDOW]
                row[: len(part)] = part
            for (_, doc, a), s in zip(some, self.network.forward(table, at.T).tolist()):
                many[doc] += 1
                if s > score[doc]:
                    score[doc], place[doc] = s, a
        return score, place, many

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1; a text without words gets 0."""
        worst, _, many = self.worst(texts)
        known = many > 0
        x = np.c_[np.where(known, worst, 0), np.log(np.maximum(many, 1)), np.ones(len(many))] @ np.array(self.curve)
        return np.where(known, 1 / (1 + np.exp(-np.clip(x, -30, 30))), 0.0)


def suspect_windows(split: list[list[bytes]], labels: np.ndarray) -> np.ndarray:
    """Where to look first in each text: the window with the word that is most
    typical of toxic texts.  Most windows of a long toxic text are clean."""
    holders = [Counter(), Counter()]
    for words, label in zip(split, labels.tolist()):
        holders[label].update(set(words))
    rare = [np.log(max(1, (labels == label).sum())) for label in (0, 1)]
    typical = {w: np.log(n + 0.5) - rare[1] - np.log(holders[0][w] + 0.5) + rare[0] for w, n in holders[1].items() if n > 2}
    place = []
    for words in split:
        score = np.fromiter((typical.get(w, -9.0) for w in words), np.float64, len(words))
        place.append(max(windows(len(words)), key=lambda a: score[a : a + WINDOW].max()))
    return np.array(place)


def fit(texts: list[str], labels: np.ndarray, share: float = 0.5, rounds: int = 10, batch: int = 64, rate: float = 0.01) -> ToxicityModel:
    """Train on labelled texts.  ``share`` is how common toxic texts are where
    the model will be used; it sets the level of the scores."""
    encoded = [t.encode() for t in texts]
    some = [k for k, t in enumerate(encoded) if t.split()]
    encoded, labels = [encoded[k] for k in some], labels[some]
    model, step = ToxicityModel(Network()), 0
    chance = np.random.default_rng(3)
    split = [words_of(t) for t in encoded]
    for turn in range(rounds if len(set(labels.tolist())) == 2 else 0):
        if turn == 0:
            place = suspect_windows(split, labels)
        elif turn > 1:
            _, place, _ = model.worst(encoded)
        order = chance.permutation(len(split))
        for k in range(0, len(order), batch):
            part = order[k : k + batch]
            words = [split[d][place[d] : place[d] + WINDOW] for d in part]
            distinct = sorted(set().union(*words))
            number = dict(zip(distinct, range(len(distinct))))
            at = np.full((WINDOW, len(part)), -1, np.int64)
            for column, s in enumerate(words):
                at[: len(s), column] = [number[x] for x in s]
            step += 1
            g = model.network.gradient(*spell(distinct), at, labels[part])
            model.network.learn(g, step, rate * (1 if turn < rounds - 3 else 0.3))
    worst, _, many = model.worst(encoded)
    if len(set(labels.tolist())) == 2:
        curve = logistic_fit(np.c_[np.clip(worst, -20, 20), np.log(many)], labels)
        share = min(max(share, 0.001), 0.999)
        model.curve = (float(curve[0]), float(curve[1]), float(curve[2] + np.log(share / (1 - share))))
    vars(model.network).pop("moments", None)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 1000, held_out: tuple[int, int] | None = None) -> ToxicityModel:
    """A model fitted on at most ``per_class`` labelled documents of each
    kind, whole texts.  Labels of held-out documents have no say, not even in
    how common toxic texts are."""
    texts, marks = labelled_sample(docs, labels, label, per_class, held_out)
    share = known_labels(labels, label, held_out).agg(F.avg("_label")).first()[0]
    return fit(texts, marks, share or 0.5)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Column: the score of each whole text of ``docs``, from 0 to 1 (toxic).
    NULL, empty and blank texts get 0."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def scan(texts: pa.Array) -> pa.Array:
        out, some, size = [], [], 0
        for text in texts:
            some.append(text.as_py())
            size += len(some[-1])
            if size > 4 << 20:
                out.append(held.value.scores(some))
                some, size = [], 0
        out.append(held.value.scores(some))
        return pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(scan, "double")(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary"))
