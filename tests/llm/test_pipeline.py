"""The stages from documents to packed sequences, on rows that each stage must treat."""

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, `page.rank` double, removed int"


@pytest.fixture
def corpus(spark, tmp_path):
    def write(docs, labels=(), benchmark=()):
        for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                                   ("benchmark", benchmark, "item_id long, text string")):
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_drops_what_it_should(spark, corpus, prose):
    item = prose(40, 900)
    texts = {i: prose(80, i) for i in range(60)}
    texts |= {100: texts[3], 101: texts[4] + " more", 102: f"{prose(60, 700)} {item} {prose(60, 701)}"}
    texts |= {200 + i: " ".join(w + "%%%" for w in prose(60, 800 + i).split(" ")) for i in range(10)}
    rows = [(i, text, "en", 0.5, 1) for i, text in texts.items()] + [(5, texts[5], "en", 0.5, 1), (300, None, None, None, None), (301, "", "en", None, None)]
    base = corpus(rows, [(i, 1, 0) for i in range(30)] + [(200 + i, 0, 0) for i in range(3)], [(1, item)])
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base).columns == docs.columns
    packed = corpus_pipeline.run(spark, base).collect()
    kept = sorted(r.doc_id for r in packed)
    assert kept == [*range(60), 300]
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_empty_tables(spark, corpus, prose):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
    some = corpus([(i, prose(60, i), "en", 0.1, 1) for i in range(5)])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, some).collect()) == list(range(5))
