import random

import pytest

ODD_SCHEMA = "doc_id long, text string, ident string, removed int, row string, good int, toxic string"


@pytest.fixture(scope="session")
def prose():
    """Made-up texts: a function from a number of words and a seed to prose."""
    def write(words, seed):
        rng = random.Random(seed)
        syllables = "ba de fi go lu ma ne pi ro su ta ve wi xo yu za".split()
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(2, 4)))
                        + rng.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """NULLs, empty and long texts, repeated rows and ids, and column names that
    operators use themselves."""
    long = prose(30_000, 1)
    rows = [(1, None), (2, ""), (3, "word"), (3, "word"), (4, "!!! ???"), (None, prose(40, 2)), (None, None),
            (5, prose(80, 3)), (5, prose(80, 4)), (6, long), (7, "İstanbul É " * 30), (8, "a\n\n\nb \t c"), (9, prose(80, 3))]
    return spark.createDataFrame([(i, t, "x", 1, "r", 7, None) for i, t in rows], ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
