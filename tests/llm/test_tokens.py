"""Streaming BPE and tokenizer alignment against the tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from dockflow.llm import alignment, byte_pairs

#: Made-up fragments that bring odd cuts: contractions, runs of spaces, marks and their parts, rare scripts.
BITS = ["'s", "'ll", "'l", "  ", " ", "\n", " \n", "\t", "\r\n", "word", "Ö", "été", "12", "½", "今天", "😀", "́", "!!", "'",
        "<|endoftext|>", "<|endof", "text|>", "\xa0", "\x1c", "▁", "ing", "guarantee", ";", "=", "\0"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    runs = [part * 3000 + end for part in ("a", "=", "今", " ", "guaranteeing", "😀", "-_", "'") for end in ("", "x's", " b")]
    return [*mixed, *runs, "".join(rng.choice("abcdefghij") for _ in range(20_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [*enumerate(texts), (None, None), (5, texts[5]), (-1, "")]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, pairs int, ident string").repartition(5)


def test_a_stream_in_any_pieces_gives_the_librarys_ids(folder, texts):
    from tokenizers import Tokenizer

    path = os.path.join(folder, byte_pairs.VOCABULARY_FILE)
    library, own = Tokenizer.from_file(path), byte_pairs.BytePairs(path)
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        size = (1, 2, 7, 700, 5000)[i % 5] if len(text) < 1000 else (700, 5000)[i % 2]
        found = list(own.encode(text[a:a + size] for a in range(0, len(text), size)))
        assert np.frombuffer(b"".join(found), "<u4").tolist() == ids
        assert "".join(own.decode(found)) == library.decode(ids, skip_special_tokens=False) == text
    cut = [byte_pairs.packed([i]) for i in library.encode("😀é", add_special_tokens=False).ids[1:]]
    assert "".join(own.decode(cut)) == library.decode([int.from_bytes(i, "little") for i in cut], skip_special_tokens=False)


def test_a_long_run_is_given_out_before_it_ends(folder):
    own = byte_pairs.BytePairs(os.path.join(folder, byte_pairs.VOCABULARY_FILE))
    taken = 0

    def endless():
        nonlocal taken
        while True:
            taken += 1
            yield "abcdefg" * 100

    stream = own.encode(endless())
    while not next(stream):
        pass
    assert taken < 10


def test_lookahead_follows_chains_of_rules():
    assert byte_pairs.sufficient_lookahead([]) == 0
    assert byte_pairs.sufficient_lookahead([("a", "b")]) == 1
    # "c" + "ab" waits for "a" + "b", so what follows "ca" decides about "c".
    assert byte_pairs.sufficient_lookahead([("a", "b"), ("c", "ab")]) == 2
    assert byte_pairs.sufficient_lookahead([("a", "b"), ("c", "d"), ("d", "ef")]) == 1
    with pytest.raises(ValueError):
        byte_pairs.sufficient_lookahead([("a", "b"), ("b", "c"), ("ab", "c"), ("a", "bc")])


def test_round_trip_of_documents(docs, no_docs, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, byte_pairs.VOCABULARY_FILE)
    library, wanted = Tokenizer.from_file(path), []
    for row in docs.collect():
        text = row.text or ""
        ids = library.encode(text, add_special_tokens=False).ids
        wanted.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(text.encode()).hexdigest()))
    assert Counter(map(tuple, byte_pairs.round_trip(docs, path).collect())) == Counter(wanted)
    assert byte_pairs.round_trip(no_docs, path).collect() == []


def plainly_aligned(rows, folder):
    """The same by comparing all tokens of a group with each other."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_file(os.path.join(folder, byte_pairs.VOCABULARY_FILE))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    back = {letter: byte for byte, letter in byte_pairs.byte_letters().items()}
    found = []
    for doc_id, text in rows:
        a_ids, b_ids = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        a_bytes = [bytes(back[c] for c in a_side.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                   else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        whole = f" {text}".encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append((doc_id, 0, 0, [], Counter()))
            continue
        ends = [set(np.cumsum(list(map(len, tokens))).tolist()) for tokens in (a_bytes, b_bytes)]
        groups, i, j = [], 0, 0
        at = dict.fromkeys("ab", 0)
        for end in sorted(ends[0] & ends[1]):
            first = i, j
            while at["a"] < end:
                at["a"] += len(a_bytes[i])
                i += 1
            while at["b"] < end:
                at["b"] += len(b_bytes[j])
                j += 1
            groups.append((a_ids[first[0]:i], b_ids[first[1]:j]))
        links = Counter()
        for a, b in groups:
            for x, times in Counter(a).items():
                for y, more in Counter(b).items():
                    links[x, y] += times * more
        found.append((doc_id, len(a_ids), len(b_ids), groups, links))
    docs = Counter(pair for *_, links in found for pair in links)
    top = {}
    for (a, _), n in docs.items():
        top[a] = max(top.get(a, 0), n)
    for doc_id, n_a, n_b, groups, links in found:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (doc_id, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if docs[p] == top[p[0]]),
               sum(n * docs[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("common", [1_000_000, 50])
def test_alignment_equals_plain_comparison(docs, folder, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)  # with few, most pairs are joined
    rows = alignment.aligned(docs, os.path.join(folder, byte_pairs.VOCABULARY_FILE), os.path.join(folder, alignment.PIECE_FILE))
    wanted = plainly_aligned([(r.doc_id, r.text) for r in docs.collect()], folder)
    assert Counter(map(tuple, rows.collect())) == Counter(wanted)


def test_forgotten_words_are_aligned_anew(folder, texts, monkeypatch):
    tools = [alignment.Aligner(os.path.join(folder, byte_pairs.VOCABULARY_FILE), os.path.join(folder, alignment.PIECE_FILE))
             for _ in range(2)]
    wanted = [tools[0].align(texts[i:i + 100]) for i in range(0, 1500, 100)]
    monkeypatch.setattr(alignment, "MEMO_WORDS", 60)
    for i, (sizes, sums, links) in enumerate(wanted):
        found = tools[1].align(texts[100 * i:100 * i + 100])
        assert (found[0] == sizes).all() and found[1] == sums
        assert all((a == b).all() for a, b in zip(found[2][:3], links[:3]))
    assert len(tools[1].known) < len(tools[0].known)


def test_alignment_of_nothing(no_docs, folder):
    assert alignment.aligned(no_docs, os.path.join(folder, byte_pairs.VOCABULARY_FILE),
                             os.path.join(folder, alignment.PIECE_FILE)).collect() == []


def test_sparse_products():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 5))
    sparse = [alignment.compressed(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in (a, b)]
    out = alignment.product(*sparse)
    dense = np.zeros((7, 5), int)
    dense[np.repeat(np.arange(7), np.diff(out.starts)), out.columns] = out.values
    assert (dense == a @ b).all()
    assert alignment.transposed(sparse[0]).columns.tolist() == np.nonzero(a.T)[1].tolist()
