"""Collocations against a literal count of all word runs.  All texts are made
up for the test."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter

import numpy as np
import pytest

from hearth.llm import phrases, transducers

SCHEMA = "doc_id long, text string, lang string, phrase string, part int, n long"


def _texts() -> list[tuple[str | None, str | None]]:
    chance = random.Random(3)
    words = ["the", "Of", "en", "new", "york", "times", "été", "x#", "a b", "ÄB", "1999"]
    rows = [(None, "en"), ("", "en"), (" .,; ", "en"), ("New York Times", "de")] + [("one phrase. " * 12, None)]
    for k in range(300):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\x0b"]) for _ in range(chance.randint(1, 60)))
        rows.append((text, chance.choice(["en", "en", "de", None, ""])))
    return rows + rows[-20:]


def _expected(rows, least=10, most=2000, absorbed=50) -> set[tuple]:
    found, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found.update((lang, *words[k : k + size]) for k in range(len(words) - size + 1))
    scored = []
    for (lang, *p), a in found.items():
        if len(p) > 1 and a >= least:
            cuts = [(10**6 * a * a // (found[lang, *p[:k]] * found[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            longer = [b for (other, *q), b in found.items() if other == lang and len(p) == 2 and len(q) == 3 and b >= least and p in (q[:2], q[1:])]
            if not any(100 * b >= absorbed * a for b in longer):
                scored.append((lang, -score, -a, " ".join(p).encode(), found[lang, *p[:k]], found[lang, *p[k:]]))
    out, rank = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= most:
            out.add((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("shard,slice_,parts,most", [(16 << 20, 1 << 20, 7, 2000), (2000, 50, 3, 5)])
def test_collocations_equal_literal_counts(spark, monkeypatch, shard, slice_, parts, most):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_)
    monkeypatch.setattr(phrases, "HELD_ARCS", shard // 16)
    rows = _texts()
    docs = spark.createDataFrame([(k, t, lang, "p", 1, 2) for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = [tuple(r) for r in phrases.collocations(docs, most=most, parts=parts).collect()]
    assert len(got) > 10 and set(got) == _expected(rows, most=most) and len(set(got)) == len(got)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transducers_keep_and_sum_counts():
    chance = random.Random(1)
    some = []
    for _ in range(4):
        shard = phrases.Shard()
        for _ in range(20):
            shard.add(b"en", " ".join(chance.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(30)).encode())
        some.append(shard)
    each = [t for s in some for _, t in s.transducers(1)]
    whole = transducers.union([transducers.from_bytes(transducers.to_bytes(t)) for t in each])
    paths = [[b"Aen", x, y] for x in whole.words[1:] for y in whole.words[1:]] + [[b"Aen", b"zz"], [b"Aen"]]
    sums = sum(transducers.Lookup(t).counts(paths) for t in each)
    assert np.array_equal(transducers.Lookup(whole).counts(paths), sums)
    assert sums[-1] == 4 * 20 * 30 and sums[-2] == 0
    assert len(each[0].word) < sum(len(x.up) for x in transducers.to_levels(each[0]))


def test_sums_in_steps_equal_one_sum():
    chance = random.Random(2)
    total, shards = transducers.Sum(), []
    for k in range(6):
        shard = phrases.Shard()
        shard.add(b"en", " ".join(chance.choice("abcdefg") for _ in range(200)).encode())
        shards += [transducers.from_bytes(transducers.to_bytes(t)) for _, t in shard.transducers(1)]
        total.add(shards[-1])
        if k % 2:
            total.settle()
            assert len(total.held) == 1
    paths = [[b"Aen", x, y] for x in b"a b c d e f g".split() for y in b"a b c d e f g".split()]
    each = sum(transducers.Lookup(t).counts(paths) for t in shards)
    assert np.array_equal(transducers.Lookup(total.transducer()).counts(paths), each)
    frequent = transducers.Lookup(total.transducer(25)).counts(paths)
    assert np.array_equal(frequent, np.where(each >= 25, each, frequent)) and 0 < np.count_nonzero(frequent) < len(paths)


def test_sums_make_no_object_for_each_word():
    shard = phrases.Shard()
    shard.add(b"en", " ".join(f"w{k}" for k in range(20_000)).encode())
    (content,) = (transducers.to_bytes(t) for _, t in shard.transducers(1))
    before, total = sys.getallocatedblocks(), transducers.Sum()
    for _ in range(2):
        total.add(transducers.from_bytes(content))
    total.settle()
    assert sys.getallocatedblocks() - before < 2_000
    assert transducers.Lookup(total.transducer()).counts([[b"Aen"], [b"Aen", b"w7", b"w8"]]).tolist() == [40_000, 2]
