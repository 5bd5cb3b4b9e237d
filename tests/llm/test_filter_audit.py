"""The audit against applying the filters one after another.  All texts are
made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from hearth.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, mask int, key string, rows int, deal int"


def _fails(text: str) -> str:
    words = re.findall("[^ \t-\r]+", text)
    out = "A" if len(words) < 100 else ""
    out += "B" if 100 * len(set(words)) < 80 * len(words) else ""
    out += "C" if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else ""
    return out + ("D" if re.search("[#$%&*|]", text) else "")


def test_audit_equals_filters_in_turn(spark):
    chance = random.Random(4)
    texts = [None, "", "ÄÖ é A", "same " * 120]
    for _ in range(60):
        words = [str(k) * 2 for k in range(chance.choice([90, 99, 100, 130]))] + ["again"] * chance.choice([0, 0, 40])
        words += ["LOUD"] * chance.choice([0, 0, 30]) + [chance.choice("#|%xyé") for _ in range(chance.choice([0, 1]))]
        texts.append(" ".join(words))
    rows = [(k if k % 9 else None, chance.choice(texts), chance.choice(["en", "de", None, ""])) for k in range(400)]
    rows += rows[50:54] + [(60, "another text of one id", "en")]
    labels = [(k, chance.choice([0, 1, None]), chance.choice([0, 1])) for k in range(0, 400, 2)] + [(2, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "p", 1, "k", 2, 3) for r in rows], SCHEMA).repartition(5)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}

    first: dict[str, int] = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    good, toxic = ({i for i, *v in labels if v[c] == 1} - {None} for c in (0, 1))
    docs_of: dict[str, list] = {}
    for i, text, lang in rows:
        copy = "E" if i is not None and first[text or ""] < i else ""
        docs_of.setdefault(lang or "", []).append((i, _fails(text or "") + copy))
    want = {}
    for part, held in docs_of.items():
        over = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = held
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                over[f] += len(gone)
                all_of = [d for d in held if f in d[1]]
                lost = [len([i for i, _ in gone if i in some]) for some in (good, toxic)]
                want[part, "".join(order), step] = (len(left), len(gone), len(all_of) - len(gone), len([d for d in held if d[1] == f]), *lost)
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                want[part, "".join(order), step] += (over[f],)
    assert got == want


def test_audit_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
