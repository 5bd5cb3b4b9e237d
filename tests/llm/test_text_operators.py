"""Text operators against brute-force versions, exact round trips and held-out
accuracy, over small tables with odd rows.

All texts here are made up for the tests, insults and junk included.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearth.llm import (
    contamination,
    licences,
    packing,
    quality_model,
    quality_rules,
    simhash,
    substrings,
    suffixes,
    token_files,
    tokens,
    toxicity,
)
from hearth.llm.components import components

#: The id and text columns among others whose names clash with working columns.
SCHEMA = "doc_id long, text string, lang string, spans int, version string, bits int, row string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _prose(chance: random.Random, count: int, letters: str = "abcdeghilmnorstu") -> list[str]:
    return ["".join(chance.choice(letters) for _ in range(chance.randint(2, 6))) for _ in range(count)]


def _texts() -> list[tuple[int | None, str | None]]:
    """Repeated rows and ids, NULLs, blank, short and very long texts, copies
    with few changes, and passages that several documents share."""
    chance = random.Random(5)
    shared = " ".join(_prose(chance, 70))
    short = " ".join(_prose(chance, 30))
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One  TWO\nthree"), (None, "no id here")]
    rows += [(6, "again " * 400), (7, "again " * 30), (8, " ".join(_prose(chance, 30_000)))]
    for k in range(10, 60):
        words = _prose(chance, chance.randint(20, 200))
        if k % 4 == 0:
            words[10:10] = [shared]
        if k % 7 == 0:
            words.append(short)
        rows.append((k, " ".join(words)))
    rows += [(100 + k, t) for k, t in rows[20:26]] + [rows[12], rows[12], (12, "another text of the same id")]
    near = rows[8][1].split()
    rows += [(200 + k, " ".join(near[:k] + ["changed"] + near[k + 1 :])) for k in range(5)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1, "v", 2, "r") for i, t in _texts()], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _windows_gone(rows: list, size: int) -> list[tuple]:
    """Kept words of each row by literal comparison of all windows."""
    key = lambda i: float("-inf") if i is None else i
    lowest: dict[tuple, float] = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            w = tuple(words[k : k + size])
            lowest[w] = min(lowest.get(w, key(i)), key(i))
    out = []
    for i, text in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if lowest[tuple(words[k : k + size])] < key(i):
                gone[k : k + size] = [True] * size
        out.append((str(i), " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)))
    return sorted(out)


def test_near_duplicates_equal_all_pairs(docs, nothing):
    got = simhash.near_duplicates(docs).collect()
    rows = [(i, simhash.fingerprint((t or "").encode(), 4)) for i, t in _texts()]
    group = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    assert sorted(map(str, got)) == sorted(f"Row(doc_id={i}, fingerprint='{x:016x}', component_id={lowest[g]})" for (i, x), g in zip(rows, group))
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, lowest.values()))
    assert simhash.near_duplicates(nothing).count() == 0


def test_trie_join_finds_groups_in_large_and_tiny_buckets():
    chance = np.random.default_rng(2)
    centres = chance.integers(0, 2**63, 40, dtype=np.uint64)
    bits = np.unique(np.concatenate([centres ^ (np.uint64(1) << chance.integers(0, 64, 40).astype(np.uint64)) for _ in range(30)]))
    first = simhash.trie_self_join(np.zeros(len(bits), np.int64), bits, 4)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    reach = near.copy()
    for _ in range(6):
        reach = reach @ reach
    assert (first == reach.argmax(axis=1)).all()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (500, 400)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert got == {**dict.fromkeys(range(1, 31), 1), **dict.fromkeys(range(100, 160), 100), 400: 400, 500: 400}


@pytest.mark.parametrize("buckets", [1, 7])
def test_repeated_windows_equal_brute_force(docs, nothing, buckets):
    got = substrings.without_repeats(docs, window=13, buckets=buckets).collect()
    assert sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in got) == _windows_gone(_texts(), 13)
    assert substrings.without_repeats(nothing).count() == 0


@pytest.mark.parametrize("least", [5, 50])
def test_passages_equal_brute_force(docs, nothing, least):
    rows = dict.fromkeys(_texts())
    want = {i: n for i, _, _, n in _windows_gone(list(rows), least) if n}
    got: dict[str, int] = {}
    for r in suffixes.passages(docs, least=least).collect():
        assert r.n_words >= least
        got[str(r.doc_id)] = got.get(str(r.doc_id), 0) + r.n_words
    assert got == want
    cut = suffixes.cut_passages(docs, least=least)
    assert cut.columns == docs.columns
    left = sorted((str(r.doc_id), " ".join((r.text or "").split())) for r in cut.collect())
    assert left == [(i, t) for i, t, words, gone in _windows_gone(_texts(), least) if not gone or gone < words]
    assert suffixes.passages(nothing).count() == 0 and suffixes.cut_passages(nothing).count() == 0


def test_benchmark_hits_equal_brute_force(spark, docs, nothing, monkeypatch):
    texts = dict(_texts())
    items = [("b", " ".join(texts[20].split()[5:40])), ("a", texts[30].upper()), ("a", "one two, three"), ("c", None), (None, "one"), ("d", "!?"), ("e", "once more")]
    asked = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, text in _texts():
        own, hit, names = words(text), set(), set()
        for name, item in items:
            parts = words(item)
            for w in (parts[k : k + 13] for k in range(max(1, len(parts) - 12)) if parts and name):
                for at in range(len(own) - len(w) + 1):
                    if own[at : at + len(w)] == w:
                        hit |= set(range(at, at + len(w)))
                        names.add(name)
        want.append((str(i), len(own), len(hit), sorted(names)))
    for size in (contamination.GROUP_WORDS, 20):  # one pass, then several
        monkeypatch.setattr(contamination, "GROUP_WORDS", size)
        got = contamination.benchmark_hits(docs, asked).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)
    clean = contamination.clean(docs, asked)
    assert clean.columns == docs.columns
    assert clean.count() == sum(20 * hit < n or not hit for _, n, hit, _ in want)
    assert contamination.benchmark_hits(nothing, asked).count() == 0
    assert contamination.benchmark_hits(docs, asked.limit(0)).where("n_hit > 0").count() == 0


def _ids(name: str, text: str | None) -> list[int]:
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    return library.encode(text or "", add_special_tokens=False).ids


ODD_TEXTS = ["don't it'sx !'s a_b __ 'll 12ab", "a  b c\x1cd \x85", "É é œ ß x² ½ İ ΑΣ", "日本語 😀 “q” – a…", "<|endoftext|> </w> a</w>", "a <|endoftext|> b", "a<|startoftext|>b <|ENDOFTEXT|>", "", "  "]


def test_encoders_give_the_library_ids():
    word, byte = tokens.word_encoder(TOKENIZERS), tokens.byte_encoder(TOKENIZERS)
    for text in [*ODD_TEXTS, *(t for _, t in _texts()[10:20])]:
        assert word.encode(text.encode()).tolist() == _ids("word_bpe_49k.json", text)
        assert byte(text.encode()).tolist() == _ids("byte_bpe_50k.json", text)


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/t", TOKENIZERS, partitions=3)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.tokens, "<u4").tolist() for r in rows]
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)
    assert sorted(zip(order, ids)) == sorted((-1 if i is None else i, [*_ids("word_bpe_49k.json", t), 2]) for i, t in _texts())
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{tmp_path}/t", only=[5, 999]).collect()] == [5]
    token_files.write_token_files(nothing, f"{tmp_path}/e", TOKENIZERS)
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


def test_token_dictionary_is_trained_and_used(spark, tmp_path):
    chance = random.Random(1)
    vocabulary = _prose(chance, 500)
    texts = [" ".join(chance.choices(vocabulary, k=400)) for _ in range(500)]
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{tmp_path}/t", TOKENIZERS)
    assert len(spark.read.parquet(f"{tmp_path}/t/dictionary").first()["content"]) > 1000
    some = token_files.read_token_files(spark, f"{tmp_path}/t", only=[123]).first()
    assert np.frombuffer(some.tokens, "<u4").tolist() == [*_ids("word_bpe_49k.json", texts[123]), 2]


def test_packing_keeps_every_id_once(docs, nothing):
    rows = packing.pack(docs, TOKENIZERS, size=256, partitions=3).collect()
    sequences: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    got: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: r.start):
        got.setdefault(str(r.doc_id), []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    single = [i for i, _ in _texts() if sum(i == j for j, _ in _texts()) == 1]
    for i in single:
        assert got[str(i)] == [*_ids("byte_bpe_50k.json", dict(_texts())[i]), 1]
    assert sum(r.length for r in rows) == sum(len(_ids("byte_bpe_50k.json", t)) + 1 for _, t in _texts())
    assert packing.pack(nothing, TOKENIZERS).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, order=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _labelled(chance: random.Random, count: int, junk) -> tuple[list[str], np.ndarray]:
    vocabulary, texts, labels = _prose(chance, 300), [], []
    for k in range(count):
        words = chance.choices(vocabulary, k=chance.randint(20, 150))
        texts.append(" ".join(junk(words) if k % 2 else words))
        labels.append(k % 2)
    return texts, np.array(labels)


def test_quality_model_on_held_out_texts(spark, docs, nothing):
    texts, bad = _labelled(random.Random(3), 600, lambda ws: [w + "%%%" for w in ws])
    model = quality_model.fit(texts[:400], 1 - bad[:400])
    scores = np.array([model.score(t.encode()) for t in texts[400:]])
    assert ((scores >= 0.5) == (bad[400:] == 0)).mean() > 0.95
    got = [r[0] for r in docs.select(quality_model.quality_score(docs, model)).collect()]
    assert len(got) == len(_texts()) and all(0 <= x <= 1 for x in got)
    assert nothing.select(quality_model.quality_score(nothing, model)).count() == 0
    assert 0 <= quality_model.fit([], np.array([], np.int64)).score(b"text") <= 1


def test_toxicity_network_gradient_and_held_out_texts(docs, nothing):
    network = toxicity.Network(2, np.float64)
    spelled = toxicity.spell([b"idiot", b"the", b"a", b"longer"])
    at, label = np.array([[0, 1, 2], [1, 3, -1], [2, -1, -1]]), np.array([1, 0, 1])

    def loss() -> float:
        s = network.forward(network.vectors(*spelled) @ network.w["enter"] + network.w["offset"], at)
        return float(np.mean(np.logaddexp(0, s) - label * s))

    for name, slope in network.gradient(*spelled, at, label).items():
        spot = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        network.w[name][spot] += 1e-5
        more = loss()
        network.w[name][spot] -= 2e-5
        less = loss()
        network.w[name][spot] += 1e-5
        assert (more - less) / 2e-5 == pytest.approx(slope[spot], rel=1e-4)

    chance = random.Random(4)
    insult = lambda ws: [chance.choice(["zorkfool", "zorkling", "blatherskite"]) if chance.random() < 0.05 else w for w in ws] + ["zorkfool"]
    texts, toxic = _labelled(chance, 800, insult)
    model = toxicity.fit(texts[:600], toxic[:600])
    assert ((model.scores([t.encode() for t in texts[600:]]) >= 0.5) == (toxic[600:] == 1)).mean() > 0.95
    got = [r[0] for r in docs.select(toxicity.toxicity_score(docs, model)).collect()]
    assert len(got) == len(_texts()) and all(0 <= x <= 1 for x in got)
    assert nothing.select(toxicity.toxicity_score(nothing, model)).count() == 0


def test_toxicity_reads_all_of_texts_without_spaces():
    chance = random.Random(6)
    texts, toxic = [], np.arange(1800) % 2
    for k in toxic:
        letters = chance.choices("天地人山水火木金土日月年时分上下左右大小", k=chance.randint(40, 120))
        letters[20:20] = "笨蛋傻瓜" * int(k)
        texts.append("".join(letters))
    model = toxicity.fit(texts[:1600], toxic[:1600])
    assert ((model.scores([t.encode() for t in texts[1600:]]) >= 0.5) == (toxic[1600:] == 1)).mean() > 0.95
    long = "you.are.a.very.big.and.very.old.zorkfool".encode()
    assert toxicity.words_of(b"A " + long) == [b"a", long[:24], long[12:36], long[-24:]]


def test_licence_notices_with_unknown_and_ordinary_text(spark, docs, nothing):
    texts = {
        "Some text.\nReleased under the MIT License.\nMore": ("MIT", [1]),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC", [0]),
        "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0\nAll rights reserved.": ("Apache-2.0", [0, 1]),
        "Released under the Tumbleweed License.": ("unknown", [0]),
        "I forgot my license at home": (None, []),
        "plain text": (None, []),
        "": (None, []),
    }
    rows = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    result = licences.licence_notices(rows)
    got = {r.doc_id: (r.licence, [n.paragraph for n in r.notices]) for r in result.collect()}
    assert got == {**dict(enumerate(texts.values())), 99: (None, [])}
    plan = result._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert licences.licence_notices(docs).count() == len(_texts()) and licences.licence_notices(nothing).count() == 0


def test_licence_headings_and_probabilities(spark):
    apache = "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/"
    gpl = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007"
    texts = {
        apache: "Apache-2.0", gpl: "GPL", "License: MIT": "MIT", "MIT License": "MIT", "BSD 3-Clause License": "BSD", "License: Apache-2.0": "Apache-2.0",
        "Mozilla Public License Version 2.0": "MPL-2.0", "Tumbleweed License": "unknown", "The MIT License (MIT)": "MIT", "title: x\nlicense: mit": "MIT", "She lost her license at MIT last year": None,
    }
    rows = licences.licence_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.licence for r in rows} == dict(enumerate(texts.values()))
    notices = [n for r in rows for n in r.notices]
    assert all(n.confirmed == (n.family != "unknown") and (n.probability > 0.5 or not n.confirmed) for n in notices)


def test_licence_notices_of_a_long_text(spark):
    lines = ["You need a license to drive", "Released under the MIT License", "it is distributed under", "the Apache License, Version 2.0", ""]
    texts = [(k, "\n".join(lines * n)) for k, n in enumerate([1, 10_000])]
    short, long = licences.licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [n.paragraph + 5 * k for k in range(10_000) for n in short.notices] == [n.paragraph for n in long.notices]
    assert [n.family for n in short.notices] * 10_000 == [n.family for n in long.notices]


def test_licence_notices_wrapped_over_lines(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""
    texts = {
        "Copyright (c) 2020 A. Author\n\n" + mit: [(2, "MIT")],
        bsd: [(0, "BSD")],
        gpl: [(0, "GPL"), (8, "GPL")],
        "This file is released under\nthe MIT License.": [(0, "MIT")],
        f"Released under the MIT License.\n{bsd}\nAll rights reserved.": [(0, "MIT"), (1, "BSD"), (3, "proprietary")],
        "Permission is hereby granted, free of charge, to any person\n\nobtaining a copy of this software": [(0, "unknown")],
    }
    rows = licences.licence_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in rows} == dict(enumerate(texts.values()))


def test_quality_rules_equal_plain_counts(docs, nothing):
    for r, (_, text) in zip(
        sorted(quality_rules.judged(docs).collect(), key=lambda r: (str(r.doc_id), r.word_chars)), sorted(_texts(), key=lambda x: (str(x[0]), len("".join((x[1] or "").split()))))
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times: dict[tuple, int] = {}
        for w in windows:
            times[w] = times.get(w, 0) + 1
        again = {p for k, w in enumerate(windows) if times[w] > 1 for p in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judged(nothing).count() == 0


def test_quality_rules_reject_text_unlike_its_language(spark):
    chance = random.Random(8)
    vocabulary = _prose(chance, 200)
    rows = [(k, " ".join(chance.choices(vocabulary, k=200)), "aa") for k in range(60)]
    rows += [(100, " ".join("%#9|" + str(chance.random()) for _ in range(200)), "aa"), (101, "é # x\nsame\nsame\n \n \n" + "w " * 5, None)]
    got = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[k].kept for k in range(60)) and not got[100].kept
    assert (got[101].n_symbols, got[101].n_dup_lines, got[101].word_chars) == (1, 1, 16)


def test_quality_rules_hold_rare_languages_against_themselves(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "LEAST_REFERENCE", 2000)
    chance = random.Random(9)
    common, rare = _prose(chance, 200), _prose(chance, 200, "абвгдежзиклмнопрст")
    rows = [(k, " ".join(chance.choices(common, k=30_000)), "aa") for k in range(120)]
    rows += [(200 + k, " ".join(chance.choices(rare, k=200)), "bb") for k in range(15)]  # under one in 1,000 of all words
    rows += [(300, " ".join("%#9|" + str(chance.random()) for _ in range(200)), "bb")]
    rows += [(400 + k, " ".join(chance.choices(rare, k=200)), lang) for k, lang in enumerate(["cc", None, ""])]  # too few words, or no language
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(quality_rules.references(docs)) == {"aa", "bb"}
    kept = {r.doc_id for r in quality_rules.judged(docs).where("doc_id >= 200 and kept").collect()}
    assert kept == {*range(200, 215), 400, 401, 402}
