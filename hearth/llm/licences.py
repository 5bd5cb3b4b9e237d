"""Licence notices in texts, found with Spark's own functions.

A line that holds a whole notice stands for itself; other lines are read
together with their neighbours up to a blank line, as notices are often wrapped.
A logistic regression on single words and word pairs gives them to a licence
family, to ``unknown`` (a notice of some other licence) or to ``none``.  The notices below teach the model, in many altered
forms, together with ordinary sentences that speak of licences; how sure it may
be is set on altered forms that it has not seen.  A family only counts if the
text also shares most words with one of that family's notices.

Fitting takes a second and reads no table.  Every weight belongs to a word or
pair of the notices, and each of them holds a word from a short list; texts
without such a word are done after one comparison.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices of each family, as authors write them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "CC0": [
        "Dedicated to the public domain under CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Released under the GNU GPL version 2",
        "See the GNU General Public License for more details",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "proprietary": [
        "All rights reserved",
        "Copyright 2020 the authors. All rights reserved",
        "No part of this publication may be reproduced without prior written permission of the publisher",
    ],
}
#: Titles of licence texts and short statements, which count only on lines that
#: say little else.
HEADINGS = {
    "Apache-2.0": ["Apache License", "Apache License, Version 2.0", "License: Apache 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "License: BSD"],
    "CC-BY": ["Creative Commons Attribution 4.0 International", "License: CC BY 4.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International", "License: CC BY-NC 4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International", "License: CC BY-SA 4.0"],
    "CC0": ["CC0 1.0 Universal", "License: CC0"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 3", "License: GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "License: LGPL"],
    "MIT": ["MIT License", "License: MIT"],
    "MPL-2.0": ["Mozilla Public License", "Mozilla Public License, version 2.0", "License: MPL 2.0"],
}
#: Made-up names that stand for licences the model does not know.
OTHER_NAMES = ["Harbour", "Quillwort", "Zephyr", "Northwind", "Ostrea", "Larkspur", "Basalt", "Meridian"]
OTHER_FORMS = [
    "Released under the {} License",
    "Licensed under the {} License, Version 2.0",
    "This work is licensed under the {} Public License, version 3",
    "SPDX-License-Identifier: {}-1.0",
    "{} License",
    "License: {}",
]
#: Sentences that hold words of the notices but grant nothing.
ORDINARY = [
    "The driver lost his license after the accident on the bridge",
    "She applied for a fishing license and a permit at the public office",
    "All members of the general assembly have reserved the right to speak",
    "The source of the river is free of charge to visit for any person",
    "Version 2.0 of the game was released in the spring under a new name",
    "They waited for permission to use the files of the public library",
    "The author of this work lives under the bridge in the north of the city",
    "Copyright law and patent law were taught by the same professor",
    "A creative mind needs common sense and the following conditions",
    "He studied at MIT and worked on the Apache helicopter program",
    "The rights of the people are reserved for all who live here",
    "I forgot my license at home",
    "She lost her license at MIT",
    "You need a license to drive and to marry",
    "It is a free country and this is the general opinion of the public",
]
#: Every feature of the model holds one of these words.
TELLING = (
    "licensed license licence licenced released spdx copyright reserved redistribution permission permitted gnu gpl lgpl bsd mit apache mozilla mpl creative "
    "commons cc cc0 nc sa domain waived reproduced noncommercial sharealike redistribute"
).split()
NONE, UNKNOWN = "none", "unknown"
CLASSES = [NONE, UNKNOWN, *NOTICES]
#: Share of a notice's words that a text needs to confirm its family.
CONFIRMED = 0.75
_SPLIT = r"[^0-9a-z]+"
#: Words of the longest notice: a notice with a word in some line has no words
#: further from that line than this.
REACH = max(len(re.split(_SPLIT, t.lower())) for texts in NOTICES.values() for t in texts)


def words_of(text: str) -> list[str]:
    return [w for w in re.split(_SPLIT, text.lower()) if w]


def features_of(words: list[str]) -> set[str]:
    """Words and pairs of neighbouring words that hold a telling word."""
    pairs = [(w,) for w in words] + list(zip(words, words[1:]))
    return {" ".join(p) for p in pairs if not set(p).isdisjoint(TELLING)}


def _examples(chance: np.random.Generator, times: int) -> list[tuple[set[str], int]]:
    """Altered forms of all sentences: a few words lost, ordinary ones around."""
    made = [(t, CLASSES.index(name)) for known in (NOTICES, HEADINGS) for name, texts in known.items() for t in texts]
    made += [(form.format(name), 1) for form in OTHER_FORMS for name in OTHER_NAMES]
    made += [(t, 0) for t in ORDINARY for _ in range(3)]
    out = []
    for text, label in made:
        words = words_of(text)
        for k in range(times):
            some = [w for w in words if not k or w in TELLING or chance.random() > 0.1]
            before, after = (words_of(str(chance.choice(ORDINARY)))[: int(chance.integers(0, 6))] for _ in range(2))
            keep = [w for w in before if w not in TELLING], [w for w in after if w not in TELLING]
            out.append((features_of([*keep[0], *some, *keep[1]] if k else some), label))
    return out


def _shares(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(steps: int = 400, shrink: float = 2e-4) -> tuple[dict[str, list[float]], list[float]]:
    """Weights of each feature for each class, and those that every paragraph
    gets.  Small weights shrink to zero, and features without any are left out."""
    chance = np.random.default_rng(11)
    learn, check = _examples(chance, 12), _examples(chance, 4)
    names = sorted(set().union(*(f for f, _ in learn)))
    place = {f: k for k, f in enumerate(names)}

    def matrix(examples: list) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(examples), len(names) + 1))
        x[:, -1] = 1
        for row, (features, _) in zip(x, examples):
            row[[place[f] for f in features if f in place]] = 1
        return x, np.eye(len(CLASSES))[[label for _, label in examples]]

    x, y = matrix(learn)
    w = np.zeros((x.shape[1], len(CLASSES)))
    for _ in range(steps):
        w -= 2.0 * x.T @ (_shares(x @ w) - y) / len(x)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - 2.0 * shrink, 0)
    x, y = matrix(check)
    sure = min(np.arange(0.25, 4.01, 0.25), key=lambda s: -np.log((_shares(s * (x @ w)) * y).sum(axis=1) + 1e-12).mean())
    w = w * sure
    return {f: w[k].round(4).tolist() for f, k in place.items() if w[k].any()}, w[-1].round(4).tolist()


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, licence, licences, notices)``, one row for each row of ``docs``.

    ``notices`` lists each notice found: ``paragraph``, the number of its line
    (from 0; of a wrapped notice the first line that names licence matters), its
    family, the model's probability of that family, and whether a known notice
    confirmed it; an unconfirmed family is reported as ``unknown``.  Wrapped notices of one family
    without a blank line in between are one.  ``licences`` are the distinct
    families in order, and ``licence`` is the one with the highest probability.
    Texts without a notice, NULL and empty texts have empty lists and a NULL
    licence.  Time and memory grow in proportion to a text's lines."""
    weights, every = fit()
    zero = F.array(*[F.lit(x) for x in every])
    table = F.create_map(*[c for f, w in weights.items() for c in (F.lit(f), F.array(*map(F.lit, w)))])
    telling = F.array(*map(F.lit, TELLING))

    def words(line: Column) -> Column:
        return F.filter(F.split(F.lower(line), _SPLIT), lambda w: w != "")

    def judged(own: Column) -> Column:
        """Family and probability by the softmax of the scores, which are sums
        over the features."""
        pairs = F.zip_with(own, F.slice(own, 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))
        found = F.filter(F.transform(F.array_distinct(F.concat(own, pairs)), lambda f: F.element_at(table, f)), lambda w: w.isNotNull())
        return chosen(F.aggregate(found, zero, lambda total, w: F.zip_with(total, w, lambda a, b: a + b)))

    def chosen(scores: Column) -> Column:
        def choose(s: Column) -> Column:
            top = F.array_max(s)
            share = 1 / F.aggregate(s, F.lit(0.0), lambda total, x: total + F.exp(x - top))
            unknown = share * F.exp(s[CLASSES.index(UNKNOWN)] - top)
            family = F.element_at(names, F.array_position(s, top).cast("int"))
            return F.struct(family.alias("family"), share.alias("probability"), unknown.alias("unknown"))

        return F.transform(F.array(scores), choose)[0]

    def confirmed(own: Column, family: Column, before: Column | None = None, after: Column | None = None, line: Column | None = None) -> Column:
        """Whether ``own`` holds most words of one of the family's notices;
        ``before`` (nearest word first) and ``after`` are the words around it,
        of which as many count as the notice has.  Given its ``line``, ``own`` may
        also be a heading, unless it goes on from the line before: that starts
        with a small letter and a word that no heading has."""
        known = F.lit(False)
        for name, texts in NOTICES.items():
            for t in texts:
                notice, size = sorted(set(words_of(t))), len(words_of(t))
                near = own if before is None else F.concat(F.slice(before, 1, size), own, F.slice(after, 1, size))
                shared = F.size(F.array_intersect(near, F.array(*map(F.lit, notice))))
                known = known | ((family == name) & (shared >= CONFIRMED * len(notice)))
        for name, texts in HEADINGS.items() if line is not None else ():
            for t in texts:
                title = words_of(t)
                begins = ~line.rlike("^[^0-9A-Za-z]*[a-z]") | F.get(own, F.lit(0)).isin(title)
                whole = F.size(F.array_intersect(own, F.array(*map(F.lit, title)))) == len(set(title))
                known = known | ((family == name) & (F.size(own) <= len(title) + 3) & whole & begins)
        return known

    def counted(places: Column, size: Column) -> Column:
        """For each of ``size`` lines, how many of the ascending ``places`` lie before it."""
        ends = F.concat(places, F.array(size - 1))
        starts = F.concat(F.array(F.lit(-1)), places)
        return F.flatten(F.transform(F.zip_with(starts, ends, lambda a, b: b - a), lambda gap, k: F.array_repeat(k, gap)))

    names = F.array(*map(F.lit, CLASSES))
    lines = F.split(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")), "\n")
    numbered = F.transform(lines, lambda line, k: F.struct(k.cast("long").alias("paragraph"), line.alias("line")))
    likely = F.filter(numbered, lambda p: F.arrays_overlap(F.split(F.lower(p["line"]), _SPLIT), telling))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), lines.alias("_t"), likely.alias("_l"))

    def with_fields(rows: DataFrame, name: str, **fields) -> DataFrame:
        """Adds fields to the structs of an array; each is computed once."""
        kept = rows.schema[name].dataType.elementType.names
        return rows.withColumn(name, F.transform(name, lambda p: F.struct(*[p[c].alias(c) for c in kept if c not in fields], *[f(p).alias(c) for c, f in fields.items()])))

    # Lines by themselves.
    rows = with_fields(rows, "_l", own=lambda p: words(p["line"]))
    rows = with_fields(rows, "_l", alone=lambda p: judged(p["own"]))
    rows = with_fields(rows, "_l", sure=lambda p: confirmed(p["own"], p["alone"]["family"], line=p["line"]))

    # The other likely lines with their neighbours.  A line without words, or
    # with a notice of its own, ends what belongs together.
    nothing = F.array().cast("array<string>")
    whole = F.transform(F.filter("_l", lambda p: p["sure"]), lambda p: p["paragraph"].cast("int"))
    rows = rows.withColumn("_open", F.exists("_l", lambda p: ~p["sure"])).withColumn("_n", counted(whole, F.size("_t") + 1))
    ended = F.zip_with(F.slice("_n", F.lit(1), F.size("_t")), F.slice("_n", F.lit(2), F.size("_t")), lambda a, b: b > a)
    parts = F.zip_with("_t", ended, lambda line, sure: F.when(sure, nothing).otherwise(words(line)))
    rows = rows.withColumn("_w", F.when(F.col("_open"), parts).otherwise(F.array().cast("array<array<string>>")))
    blank = F.filter(F.transform("_w", lambda own, k: F.when(F.size(own) == 0, k)), lambda k: k.isNotNull())
    rows = rows.withColumn("_b", counted(blank, F.size("_w")))

    def around(p: Column, back: bool) -> Column:
        """Up to ``REACH`` words next to a line, nearest first."""
        k = p["paragraph"].cast("int")
        first = F.greatest(k - REACH, F.lit(0))
        near = F.slice("_w", first + 1, k - first) if back else F.reverse(F.slice("_w", k + 2, F.lit(REACH)))
        return F.aggregate(near, nothing, lambda far, own: F.when(F.size(own) == 0, nothing).otherwise(F.slice(F.concat(F.reverse(own) if back else own, far), 1, REACH)))

    def unless_sure(f):
        return lambda p: F.when(~p["sure"], f(p))

    rows = with_fields(rows, "_l", before=unless_sure(lambda p: around(p, True)), after=unless_sure(lambda p: around(p, False)))
    rows = with_fields(rows, "_l", joined=unless_sure(lambda p: judged(F.concat(F.reverse(p["before"]), p["own"], p["after"]))))
    rows = with_fields(
        rows,
        "_l",
        wrapped=lambda p: F.coalesce(confirmed(p["own"], p["joined"]["family"], p["before"], p["after"]), F.lit(False)),
    )
    # A one-element array holds the counts, so that they are made once and not for each line.
    blocks = F.transform(F.array("_b"), lambda b: F.transform("_l", lambda p: F.get(b, p["paragraph"].cast("int"))))[0]
    rows = rows.withColumn("_l", F.zip_with("_l", blocks, lambda p, block: p.withField("block", block)))

    def reported(p: Column, verdict: str) -> Column:
        sure = p["sure"] | p["wrapped"]
        family = F.when(sure, p[verdict]["family"]).otherwise(F.lit(UNKNOWN))
        share = F.when(sure, p[verdict]["probability"]).otherwise(p[verdict]["unknown"])
        return F.struct(p["paragraph"].alias("paragraph"), family.alias("family"), share.alias("probability"), sure.alias("confirmed"))

    # Sorted by block and family, a wrapped notice follows the others that are one with it.
    wrapped = F.transform(
        F.filter("_l", lambda p: p["wrapped"]),
        lambda p: F.struct(p["block"].alias("block"), p["joined"]["family"].alias("family"), reported(p, "joined").alias("notice")),
    )
    rows = rows.withColumn("_p", F.array_sort(wrapped))
    before = F.concat(F.array(F.lit(None).cast(rows.schema["_p"].dataType.elementType)), F.col("_p"))
    new = F.zip_with("_p", before, lambda p, q: F.when(~(p["block"].eqNullSafe(q["block"]) & p["family"].eqNullSafe(q["family"])), p["notice"]))
    single = F.transform(F.filter("_l", lambda p: ~p["wrapped"] & (p["alone"]["family"] != NONE)), lambda p: reported(p, "alone"))
    rows = rows.select("doc_id", F.array_sort(F.concat(F.filter(new, lambda n: n.isNotNull()), single)).alias("notices"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["confirmed"].alias("c"), n["probability"].alias("p"), n["family"].alias("family"))))
    families = F.array_distinct(F.transform("notices", lambda n: n["family"]))
    return rows.select("doc_id", best["family"].alias("licence"), families.alias("licences"), "notices")
