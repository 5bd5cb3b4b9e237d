"""Text quality by compression: a text is like the texts that help to compress it.

Two zstandard dictionaries hold good and bad labelled text.  Each piece of a
document is compressed with both, and the difference of the sizes, as a share
of the text's length, becomes a score by a logistic curve fitted on labelled
documents that are in neither dictionary.  The curve also knows how long the
text is, since a short one says little.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.samples import labelled_sample

LEVEL, PIECE = 3, 2048
#: Bytes of text at which a size difference counts half.
HALF = 200


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 60, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression on the columns of ``x`` and a constant,
    both labels counting alike in total; by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + ridge * w
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return w


class QualityModel:
    """Dictionaries, and the curve that turns size differences into scores."""

    def __init__(self, good: bytes, bad: bytes, curve: tuple[float, float, float] = (10.0, 0.0, 0.0)):
        self.good, self.bad, self.curve = good, bad, curve

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "curve": self.curve}

    def _packers(self) -> list:
        if not hasattr(self, "_made"):
            self._made = []
            for text in (self.good, self.bad):
                held = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(text) >= 8 else None
                if held:
                    held.precompute_compress(level=LEVEL)
                self._made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False))
        return self._made

    def measures(self, text: bytes) -> tuple[float, float]:
        """How much smaller the good dictionary makes the text, as a share of
        its length, and the weight of that length; both 0 for an empty text."""
        good, bad = self._packers()
        pieces = [text[k : k + PIECE] for k in range(0, len(text), PIECE)]
        saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)
        return 10 * saved / (len(text) + HALF), len(text) / (len(text) + HALF)

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.curve, (*self.measures(text), 1.0)), -30, 30))))


def fit(texts: list[str], labels: np.ndarray, dictionary_bytes: int = 256 << 10) -> QualityModel:
    """A model from labelled texts: of every second text of a label a piece,
    from anywhere in it, goes into the dictionary; the others fit the curve."""
    encoded = [t.encode() for t in texts]
    parts = {}
    for label in (0, 1):
        mine = [t for t, y in zip(encoded, labels) if y == label]
        each = max(PIECE, 2 * dictionary_bytes // max(1, len(mine)))
        starts = [zlib.crc32(t) % max(1, len(t) - each + 1) for t in mine[::2]]
        parts[label] = b"\n".join(t[a : a + each] for a, t in zip(starts, mine[::2]))[-dictionary_bytes:]
    same = min(map(len, parts.values())) or dictionary_bytes
    model = QualityModel(parts[1][-same:], parts[0][-same:])
    rest, seen = [], {0: 0, 1: 0}
    for text, label in zip(encoded, labels.tolist()):
        if seen[label] % 2:
            rest.append((*model.measures(text), label))
        seen[label] += 1
    if len({row[-1] for row in rest}) == 2:
        rows = np.array(rest)
        model.curve = tuple(logistic_fit(rows[:, :-1], rows[:, -1]).tolist())
    return model


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Column: the score of each text of ``docs``, from 0 (bad) to 1 (good).
    NULL and empty texts get the score that goes with no evidence."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([held.value.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(scan, "double")(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary"))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500, held_out: tuple[int, int] | None = None) -> QualityModel:
    """A model fitted on at most ``per_class`` labelled documents of each kind."""
    return fit(*labelled_sample(docs, labels, label, per_class, held_out))
