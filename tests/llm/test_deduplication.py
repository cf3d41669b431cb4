"""Near-duplicates and repeated passages against brute force and planted copies."""

import itertools
import random
import re

import pyarrow as pa

from dockflow.llm.components import connected_components
from dockflow.llm.hashing import words
from dockflow.llm.near_duplicates import choose_bands, keep_one_of_each, near_duplicates
from dockflow.llm import near_duplicates as module
from dockflow.llm.repeats import remove_repeats
from dockflow.llm.shared import Scratch


def runs_of_five(text):
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_words_of_all_scripts():
    texts = ["Größe «été»\u00a0— naïve…", "今天，天气 good很好。", "", "กี่ab ไป", "한국어 문장", "a"]
    wanted = [["größe", "été", "naïve"], [*"今天天气", "good", *"很好"], [], ["กี่", "ab", "ไ", "ป"], ["한국어", "문장"], ["a"]]
    found, data = words(pa.array(texts)), "".join(texts).lower().encode()
    parts = [data[a:b].decode() for a, b in zip(found.starts, found.ends)]
    assert [parts[a:b] for a, b in zip(found.bounds, found.bounds[1:])] == wanted


def test_near_copies_and_passages_without_spaces(spark):
    # Made-up strings of Chinese characters, for the test only.
    rng = random.Random(8)
    write = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) + rng.choice(["", "", "", "", "，", "。"]) for _ in range(n))
    text, passage = write(300), write(80)
    rows = [(1, text), (2, text[:150] + "新" + text[151:]), (3, write(60) + passage + write(60)), (4, write(70) + passage + write(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [1, 3, 4]
    gone = {r.doc_id: sum(s.end - s.start for s in r.removed) for r in remove_repeats(docs).collect()}
    assert gone[1] == gone[3] == 0 and gone[2] > 250 and 60 < gone[4] <= len(passage) + 1


def test_a_passage_wrapped_differently_is_cut(spark, prose):
    passage = prose(300, 77).replace("\n", "").split(" ")
    wrapped = "\n".join(" ".join(passage[i:i + 9]) for i in range(0, 300, 9))
    docs = spark.createDataFrame([(1, " ".join(passage)), (2, f"{prose(40, 5)}\n{wrapped}\n{prose(40, 6)}")], "doc_id long, text string")
    found = {r.doc_id: r.removed for r in remove_repeats(docs).collect()}
    assert found[1] == [] and sum(s.end - s.start for s in found[2]) > 0.95 * len(wrapped)


def edited(text, edits, seed):
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 160)
    assert bands * rows <= 160
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (300, 200)]
    found = {r.node: r.component for r in connected_components(
        Scratch(spark), spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(40)}, 200: 200, 300: 200}


def test_links_equal_brute_force(spark, prose, monkeypatch):
    monkeypatch.setattr(module, "UNIT_TEXTS", 16)  # the large group needs several blocks
    texts = [edited(prose(120, 1), i % 6, i) for i in range(60)]
    texts += [edited(prose(90, s), k, s + k) for s in range(10, 20) for k in (0, 1, 9)] + [texts[0]] * 3
    sets = list(map(runs_of_five, texts))
    links, root = [0] * len(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [found[i].links for i in range(len(texts))] == links
    assert [found[i].class_id for i in range(len(texts))] == root
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == sorted(set(root))


def test_pages_of_one_template_are_not_all_compared(spark, prose, monkeypatch):
    # Any two pages have a similarity of about 0.4; every tenth has a near copy.
    monkeypatch.setattr(module, "UNIT_TEXTS", 16)
    planned, parts = [], module._parts
    monkeypatch.setattr(module, "_parts", lambda *tables: planned.append(parts(*tables)) or planned[-1])
    texts = [f"{prose(200, 1)} {prose(150, 1000 + i)}" for i in range(500)]
    texts += [edited(text, 3, i) for i, text in enumerate(texts[::10])]
    sets, links = list(map(runs_of_five, texts)), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            links[a] += 1
            links[b] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.links for r in near_duplicates(docs).collect()}
    assert sum(links) >= 90 and [found[i] for i in range(len(texts))] == links
    copied = planned[0].selectExpr("sum(blocks)").first()[0]
    assert planned[0].where("bands is not null").count() > 0 and copied < len(texts) * len(texts) / 16 / 2


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.class_id for r in rows if r.doc_id == 9} == {5}
    assert {r.links for r in rows if r.doc_id == 3} == {1}
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and ids.count(5) == 2 and 9 not in ids
    assert keep_one_of_each(no_docs).collect() == [] == near_duplicates(no_docs).collect()


def test_passages_inside_lines_are_cut_once_known(spark, prose):
    passages = [prose(60, 100 + i) for i in range(10)]
    rows = [(i, f"{prose(50, i)} {passages[i % 10]} {prose(40, 900 + i)}") for i in range(40)]
    rows += [(100 + i, prose(90, 2000 + i)) for i in range(40)]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    covered = []
    for i, text in rows:
        gone = [text[s.start:s.end] for s in found[i].removed]
        at, left = 0, ""
        for s in found[i].removed:
            left, at = left + text[at:s.start], s.end
        assert left + text[at:] == found[i].text
        if 10 <= i < 40:
            covered.append(sum(map(len, gone)) / len(passages[i % 10]))
        else:
            assert gone == []
    assert sum(covered) / len(covered) > 0.75 and sorted(covered)[2] > 0.4


def test_words_known_from_many_places_stay(spark):
    # Few different words: every short phrase of a new text is known, but no long passage.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("the of and to in is it was".split()) for _ in range(3000))) for i in range(40)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(r.removed == [] for r in found.collect())


def test_repeats_in_odd_rows(odd_docs, no_docs):
    out = remove_repeats(odd_docs)
    assert out.columns == [c for c in odd_docs.columns if c != "removed"] + ["removed"]
    rows = out.collect()
    assert len(rows) == odd_docs.count()
    assert [r.text for r in rows if r.doc_id == 1] == [None]
    assert all(r.removed == [] for r in rows if r.doc_id == 5)
    assert [len(r.removed) for r in rows if r.doc_id == 9] == [1]
    assert [len(r.removed) for r in rows if r.doc_id == 7] == [1]
    assert remove_repeats(no_docs).collect() == []
