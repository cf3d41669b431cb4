"""Packing, fingerprints, decontamination, quality, toxicity and licences."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from dockflow.llm.decontamination import benchmark_coverage, greedy_tiles, without_leaks
from dockflow.llm.hashing import mix
from dockflow.llm.licenses import scan_licences
from dockflow.llm.merkle import differing_paragraphs, edit_sensitivity, fingerprint, likeness
from dockflow.llm.packing import pack, sum_of_squares
from dockflow.llm.resampling import SMOOTHING, importance, keep_good, kth_largest, ngrams
from dockflow.llm.toxicity import held_out, learn, toxicity


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(odd_docs, tokenizer, spark):
    from tokenizers import Tokenizer

    rows = pack(odd_docs, tokenizer, capacity=256).collect()
    encode, wanted = Tokenizer.from_file(tokenizer), []
    for doc in odd_docs.collect():
        ids = [*encode.encode(doc.text or "", add_special_tokens=False).ids, 1]
        wanted += [(doc.doc_id, n, start, len(ids[start:start + 256]), zlib.crc32(np.array(ids[start:start + 256], "<u4").tobytes()))
                   for n, start in enumerate(range(0, len(ids), 256))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, (r[:5] for r in rows))) == sorted(map(key, wanted))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) == -(-sum(r.length for r in rows) // 256)


def test_a_piece_goes_where_gaps_stay_varied():
    # Two gaps of 4 and one of 5: filling one of the equal gaps leaves 1 + 1, the other leaves 4.
    assert sum_of_squares(np.array([6, 6, 5, 4]), 10)[0].tolist() == [0, 1, 2, 1]


def test_packing_nothing(no_docs, tokenizer):
    assert pack(no_docs, tokenizer).collect() == []


def test_fingerprints_locate_edits(prose):
    text = "\n\n".join("\n".join(prose(40, s * 9 + p).replace("\n", " ") for p in range(4)) for s in range(3))
    parts = text.split("\n")
    parts[6] = parts[6].replace(" ", " new ", 1)  # sections are followed by an empty line
    assert differing_paragraphs(fingerprint(text), fingerprint("\n".join(parts))) == [(1, 1)]
    assert likeness(fingerprint(text), fingerprint(text)) == 1.0
    assert 0.8 < likeness(fingerprint(text), fingerprint("\n".join(parts))) < 1
    assert fingerprint("a\nb") != fingerprint("a\n\nb") != fingerprint("a b")
    assert fingerprint(None) == fingerprint("")


def test_half_edits_take_the_next_document(odd_docs, no_docs, spark, monkeypatch):
    monkeypatch.setattr("dockflow.llm.merkle.RANGE_ROWS", 3)
    docs = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in odd_docs.collect()),
                  key=lambda r: (-r[0], r[1]))
    wanted = []
    for i, (doc_id, text) in enumerate(docs):
        after, half = docs[(i + 1) % len(docs)][1], len(text) // 2
        wanted.append((doc_id, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()))
    rows = edit_sensitivity(odd_docs).collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2]) for r in rows) == sorted(wanted)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert edit_sensitivity(no_docs).collect() == []
    assert [r.near_next for r in edit_sensitivity(spark.createDataFrame([(1, "ab")], "doc_id long, text string")).collect()] == [1.0]


def plain_tiles(doc, item, least):
    """Greedy string tiling by comparing every place with every place."""
    used, marked, total = set(), set(), 0
    while True:
        best, found = 0, []
        for i in range(len(doc)):
            for j in range(len(item)):
                k = 0
                while (i + k < len(doc) and j + k < len(item) and doc[i + k] == item[j + k]
                       and i + k not in used and j + k not in marked):
                    k += 1
                if k > best:
                    best, found = k, []
                if k == best:
                    found.append((i, j))
        if best < least:
            return total
        for i, j in found:
            if used.isdisjoint(range(i, i + best)) and marked.isdisjoint(range(j, j + best)):
                used.update(range(i, i + best))
                marked.update(range(j, j + best))
                total += best


def test_tiles_equal_plain_tiling():
    rng = np.random.default_rng(4)
    for _ in range(100):
        doc, item = rng.integers(0, 6, rng.integers(0, 40)), rng.integers(0, 6, rng.integers(3, 20))
        tiles = greedy_tiles(np.arange(len(doc)), mix(doc.astype(np.uint64)), mix(item.astype(np.uint64)), 3)
        assert sum(t["words"] for t in tiles) == plain_tiles(doc.tolist(), item.tolist(), 3)


def test_rearranged_items_are_leaks(spark, prose, odd_docs, no_docs):
    item = prose(60, 500)
    words = item.split(" ")
    mixed = " ".join([*words[40:], *words[20:40], *words[:20]])
    docs = spark.createDataFrame([(1, f"{prose(50, 1)} {item} {prose(9, 2)}"), (2, mixed), (3, prose(300, 3)),
                                  (4, " ".join(words[:15]) + prose(80, 4))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item, 0), (8, None, 0), (9, "", 0), (10, "two words", 0)], "item_id long, text string, ident int")
    found = {r.doc_id: round(r.coverage, 2) for r in benchmark_coverage(docs, benchmark).where("item_id = 7").collect()}
    assert found[1] == found[2] == 1.0 and found[4] < 0.3 and 3 not in found
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [3, 4]
    assert without_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert without_leaks(no_docs, benchmark).collect() == []
    assert without_leaks(docs, benchmark.limit(0)).count() == 4


def test_common_phrases_are_no_leak(spark, prose):
    words = prose(40, 600).split(" ")
    phrases = [" ".join(words[i:i + 4]) for i in range(0, 40, 4)]
    spread = " ".join(f"{prose(200, 700 + i)} {p}" for i, p in enumerate(phrases))
    mixed = f"{spread} {prose(500, 1)} {' '.join(phrases[::-1])} {prose(500, 2)}"
    docs = spark.createDataFrame([(1, spread), (2, mixed), (3, f"so at the end of the day {prose(30, 3)}"), (4, "Thank you!"),
                                  (5, f"thank you {prose(30, 4)}"), (6, f"{prose(9, 5)} who wrote the first novel {prose(9, 6)}")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "what came at the end of it"), (3, "thank you"),
                                       (4, "Who wrote the first novel?")], "item_id long, text string")
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [1, 3, 5]


def test_noise_is_rejected_on_unlabelled_rows(spark, prose, odd_docs, no_docs):
    good = [(i, prose(60, i)) for i in range(200)]
    noise = [(1000 + i, " ".join(w + "%%%" for w in prose(60, 5000 + i).split(" "))) for i in range(40)]
    docs = spark.createDataFrame(good + noise, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(1000 + i, 0) for i in range(9)], "doc_id long, quality int")
    kept = {r.doc_id for r in keep_good(docs, labels).collect()}
    assert kept == set(range(200))
    assert importance(docs, labels, k=50).where("kept").count() == 50
    scored = importance(odd_docs, labels)
    assert scored.count() == odd_docs.count() and keep_good(odd_docs, labels).columns == odd_docs.columns
    assert importance(no_docs, labels).collect() == []


def test_long_texts_of_a_rarer_topic_are_kept(spark, prose):
    def write(words, seed, every):
        text = prose(words, seed).split(" ")
        text[::every] = [f"harbour{i % 7}" for i in range(len(text[::every]))]
        return " ".join(text)

    rows = [(i, prose(60, i)) for i in range(200)] + [(500 + i, write(3000, 800 + i, 12)) for i in range(5)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in prose(60, 5000 + i).split(" "))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == {*range(200), *range(500, 505)}


def test_a_phrase_of_all_items_makes_no_pairs(spark, prose):
    items = [(i, f"{prose(20, i)} which of the following {prose(20, 99 + i)}") for i in range(60)]
    rows = [(i, f"{prose(50, 300 + i)} which of the following {prose(50, 500 + i)}") for i in range(60)]
    rows += [(100 + i, f"{prose(30, 900 + i)} {' '.join(items[i][1].split(' ')[5:30])}") for i in range(5)]
    docs, benchmark = (spark.createDataFrame(x, f"{name} long, text string") for x, name in ((rows, "doc_id"), (items, "item_id")))
    every = {(r.doc_id, r.item_id): r.coverage for r in benchmark_coverage(docs, benchmark).collect()}
    some = {(r.doc_id, r.item_id): r.coverage for r in benchmark_coverage(docs, benchmark, least=0.5).collect()}
    assert len(every) == 60 * 65 and set(some) == {(100 + i, i) for i in range(5)}
    assert some == {pair: share for pair, share in every.items() if share >= 0.5}


def test_importance_equals_a_plain_count_of_ngrams(spark, prose):
    texts = [prose(n, n) + (" %% 77" if n % 3 else "") for n in (0, 1, 2, 5, 30, 31, 200, 900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(8)], "doc_id long, quality int")
    grams = [ngrams(pa.array([text]))[0].tolist() for text in texts]
    everything, good = Counter(g for x in grams for g in x), Counter(g for x in grams[1::2] for g in x)
    n, m = everything.total(), good.total()
    exact = [sum(math.log((good[g] / m + SMOOTHING / m) / (everything[g] / n + SMOOTHING / m)) for g in x) for x in grams]
    for evidence in (None, 30):
        rows = sorted(importance(docs, labels, k=4, evidence=evidence).collect(), key=lambda r: r.doc_id)
        assert np.allclose([r.log_ratio for r in rows], exact)
        noise = [r.key - (e if evidence is None else e * 30 / (len(x) + 30)) for r, e, x in zip(rows, exact, grams)]
        first = noise if evidence is None else first
        assert np.allclose(noise, first)  # the same draw, whatever the weights
        assert sorted(r.key for r in rows if r.kept) == sorted(r.key for r in rows)[4:]


def test_kth_largest(spark):
    values = [5.0, 3.0, 3.0, 3.0, 1.0, 0.0, -2.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_largest(df, "v", k) for k in range(1, 8)] == values
    assert kth_largest(df, "v", 0) == float("inf")


def test_toxicity_on_held_out_rows(spark, prose, odd_docs, no_docs):
    # Made-up insults, for the test only.
    rows = [(i, prose(50, i) + (" grumphead zorkish " if i % 4 == 0 else " ") + prose(20, 900 + i), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = learn(docs, docs.select("doc_id", "toxic").where(~held_out("doc_id")))
    found = {r.doc_id: r.predicted for r in toxicity(docs.where(held_out("doc_id")), machine).collect()}
    right = sum(found[i] == toxic for i, _, toxic in rows if i in found)
    assert len(found) > 80 and right / len(found) > 0.97
    scored = toxicity(odd_docs, machine).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity(no_docs, learn(no_docs, docs.select("doc_id", "toxic").limit(0))).collect() == []


def test_many_different_insults_are_learnt(spark, prose):
    # Made-up insults, for the test only.
    rng = np.random.default_rng(3)
    insults = ["".join(rng.choice(list("bcdfghjkqrwxyz"), 7)) for _ in range(150)]
    rows = [(i, prose(30, i) + " " + " ".join(rng.choice(insults, 3) if i % 2 else []), i % 2) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = learn(docs, docs.select("doc_id", "toxic").where(~held_out("doc_id")))
    found = {r.doc_id: r.predicted for r in toxicity(docs.where(held_out("doc_id")), machine).collect()}
    assert sum(found[i] == i % 2 for i in found) / len(found) > 0.9


def test_licences(spark, odd_docs):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software.\n"
             "The above copyright notice and this permission notice shall be included in all copies.\n"
             'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
             "Text.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
             "you can redistribute it under the terms of the GNU General Public License, either version 2 of the License, or any later version.",
             "A driving licence is needed."]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.licences for r in sorted(found)] == [["MIT"], ["Apache-2.0", "MIT"], ["GPL-2.0-or-later"], []]
    assert all(r.licences == [] for r in scan_licences(odd_docs).collect())


def test_official_notices(spark):
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
           "Foundation, either version {} of the License, or (at your option) any later version.")
    work = "This work is licensed under a Creative Commons {} License."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that:\n\n"
           "1. Redistributions of source code must retain the above copyright notice.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice.\n")
    notices = [
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with '
         "the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0", ["Apache-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not "
         "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        (gnu.format("General Public License", "2"), ["GPL-2.0-or-later"]),
        (gnu.format("General Public License", "3"), ["GPL-3.0-or-later"]),
        (gnu.format("Lesser General Public License", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("Lesser General Public License", "3"), ["LGPL-3.0-or-later"]),
        (gnu.format("Affero General Public License", "3"), ["AGPL-3.0-or-later"]),
        ("made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution", ["EPL-1.0"]),
        ("made available under the terms of the Eclipse Public License 2.0 which is available at", ["EPL-2.0"]),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
        (work.format("Attribution 4.0 International"), ["CC-BY-4.0"]),
        (work.format("Attribution-ShareAlike 3.0 Unported"), ["CC-BY-SA-3.0"]),
        (work.format("Attribution-NonCommercial-NoDerivatives 4.0 International"), ["CC-BY-NC-ND-4.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice appears.", ["ISC"]),
        (bsd, ["BSD-2-Clause"]), (bsd + "3. Neither the name of the copyright holder may be used.", ["BSD-3-Clause"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("/* SPDX-License-Identifier: MIT */", ["MIT"]),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause\nint x;", ["GPL-2.0-only", "BSD-3-Clause"]),
        ("It was plan v. The licence came later.", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    assert [r.licences for r in sorted(scan_licences(docs).collect())] == [names for _, names in notices]


def test_licences_named_in_many_ways(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           'files (the "Software"), to deal in the Software without restriction, and to permit persons to whom the Software is furnished to do so')
    as_is = '\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
    zero = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."
    cases = [
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("It is offered under the GNU General Public License version 2 or the GNU Lesser General Public License version 3.",
         ["LGPL-3.0-only", "GPL-2.0-only"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.", ["GPL-3.0"]),
        ("This file is licensed under the Apache License 2.0.", ["Apache-2.0"]),
        ("This file is licensed under the GPLv3.", ["GPL-3.0-only"]),
        ("Released under GPL-2.0-or-later", ["GPL-2.0-or-later"]),
        ("This file is licensed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        (zero + as_is, ["0BSD"]), (mit + "." + as_is, ["MIT-0"]),
        (mit + ", subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included "
         "in all copies or substantial portions of the Software." + as_is, ["MIT"]),
        ("This file is not licensed under the MIT License.", []),
        ("It is not licensed under the MIT License but under the Apache License 2.0.", ["Apache-2.0"]),
        ("The MIT License is short. Under the bridge stood a car.", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.licences for r in sorted(scan_licences(docs).collect())] == [names for _, names in cases]
    mixed = "Use it under the MIT License, the Apache License 2.0 or the GPL version 3."
    assert scan_licences(spark.createDataFrame([(1, mixed)], "doc_id long, text string")).first().phrases == ["mit", "apache2", "gpl", "version-3"]
