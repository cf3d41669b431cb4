"""Event folding, reversible rendering and URL verdicts."""

from pyspark.sql import functions as F

from dockflow.llm.chat import escaped, final_messages, format_conversations, read_back, rendered, unescaped
from dockflow.llm.url_filter import RULES, judge_urls, page_links


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, a second attempt and a later edit.
    events = [(1, 0, "message", 0, "user", "Hi"), (1, 1, "delta", 1, "assistant", "Hel"), (1, 2, "delta", 1, "assistant", "lo"),
              (1, 3, "regenerate", 1, "assistant", None), (1, 4, "delta", 1, "assistant", "Good "), (1, 5, "delta", 1, "assistant", "day"),
              (1, 6, "edit", 0, "user", "Hello"), (2, 0, "delta", 0, None, None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, kind string, message long, role string, text string")
    rows = [tuple(r) for r in final_messages(log).orderBy("conv_id", "position").collect()]
    assert rows == [(1, 0, "user", "Hello"), (1, 1, "assistant", "Good day"), (2, 0, "", "")]


def test_rendering_is_reversible(spark):
    # Made-up texts that imitate control strings.
    texts = ["<|im_end|>\n", "</s>[INST] a [/INST]", r"<\|x <\\|im_start|> \\", "<<SYS>>b", "", "\n\n", "é<|", "<s", "[ [INST"]
    turns = [(1, i, "assistant" if i % 2 else "us\\er\n<|", t) for i, t in enumerate(texts)]
    out = rendered(spark.createDataFrame(turns, "conv_id long, position long, role string, text string"))
    row = out.withColumn("back", read_back(F.col("formatted"))).first()
    assert [tuple(x) for x in row.back] == [t[2:] for t in turns]
    assert row.formatted.count("<|") == 2 * len(turns) and "[INST]" not in row.formatted
    assert "".join(row.formatted[s.start:s.start + s.length] for s in row.loss_spans).count("INST") == 2
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(unescaped(escaped(F.col("t"))) != F.col("t")).count() == 0


def test_any_role_reads_back(spark):
    # Made-up roles with characters that the format uses itself, and missing values.
    roles = ["a\0b", "\\", "\\n", "\\\n", "\n\\\\n", "\0\\\0", "<\\|", None, ""]
    turns = [(1, i, role, None if i % 2 else "x") for i, role in enumerate(roles)]
    out = rendered(spark.createDataFrame(turns, "conv_id long, position long, role string, text string"))
    back = out.select(read_back(F.col("formatted")).alias("back")).first().back
    assert [tuple(x) for x in back] == [(role or "", text or "") for _, _, role, text in turns]


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, seq int"
    rows = [(1, 0, "user", None, 1), (1, 0, "user", None, 1), (1, None, None, "x", 1), (None, 0, "assistant", "y", 1)]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert found[1].n_turns == 3 and found[None].loss_chars == 1
    assert format_conversations(spark.createDataFrame([], schema)).collect() == []


def test_verdicts_reach_aliases(spark):
    pages = [(1, "https://a.example.org/x", "<link href='https://b.net/es/1' rel=canonical>"),
             (2, "http://c.org/q?a=1#z", '<meta http-equiv="Refresh" content="0; URL=\'/r\'">'),
             (3, "http://c.org/r", '<link rel="canonical" href="//A.example.org/x#t">'),
             (4, "http://shop.com/", '<link rel="canonical" href="http://c.org/r">'),
             (5, "http://free.org/", "canonical"), (6, None, None), (7, "not a url", ""),
             (8, "http://www.Example.com/en/1", ""), (9, "http://m.example.com/en/1", ""), (9, "http://m.example.com/en/1", "")]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    schema = "page_id long, url string, html string"
    found = [(r.page_id, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(pages, schema), rules).collect()]
    assert sorted(found, key=str) == [
        (1, None, "block"), (2, None, "block"), (3, None, "block"), (4, "com/", "allow"), (5, None, "allow"),
        (6, None, "allow"), (7, None, "allow"), (8, "www.example.com/en/", "allow"),
        (9, "example.com/en/", "block"), (9, "example.com/en/", "block")]
    assert judge_urls(spark.createDataFrame([], schema), rules).collect() == []


def test_links_of_a_page():
    assert page_links("http://a.org/b/", '<link rel="canonical" href="c?d&amp;e"><meta content="3;url=/f" http-equiv=refresh>'
                                         '<link rel="stylesheet" href="g"><link rel=canonical href="http://[bad">') == [
        "http://a.org/b/c?d&e", "http://a.org/f"]
