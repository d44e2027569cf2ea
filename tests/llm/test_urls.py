from __future__ import annotations

import re

from pyspark.sql import functions as F

from edgepoint.llm.urls import judge_urls, looks_bad

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]


def parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")


def test_hosts_paths_and_rules(spark, small_dir):
    urls = ["http://EXAMPLE.com/en/1", "https://www.example.com/en/2?x=/a", "http://shop.example.com/fr#/en/", "http://notexample.com/en/x",
            "http://x.org?a=1", "http://x.org#a://b/c", None, "", "no scheme/a", "a://b://c/d", "http://ÉX.org/ä\nb", "http://com/", "http://com"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = sorted(judge_urls(rows, RULES).collect())
    assert [(r.host, r.path) for r in got] == [parts(u) for u in urls]
    assert [(r.rule, r.verdict) for r in got][:4] == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), ("com/", "allow")]
    assert [r.rule for r in got][4:] == [None] * 7 + ["com/", None]
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url")
    assert all((r.host, r.path) == parts(r.url) for r in judge_urls(pages, RULES).collect())


def test_templates_learn_from_labels(spark):
    rows = [(f"http://h.org/bad/{i}", 1 if i < 30 else None) for i in range(40)]
    rows += [(f"http://h.org/good/{i}.html", 0 if i < 30 else None) for i in range(40)]
    rows += [(f"http://h.org/worse/{i}/x", 1 if i < 2 else None) for i in range(4)] + [(f"http://other.org/bad/{i}", None) for i in range(3)]
    judged = judge_urls(spark.createDataFrame(rows, "url string, bad int"), [], bad=F.col("bad")).collect()
    verdicts = {(r.host, r.template): r.verdict for r in judged}
    assert verdicts == {("h.org", "/bad/*"): "block", ("h.org", "/good/*"): "allow", ("h.org", "/worse/*/x"): "block", ("other.org", "/bad/*"): "allow"}


def test_every_level_of_the_tree_is_generalised_and_judged(spark):
    """Half of the labels are held out; the templates predict them where the host alone can't."""
    name = lambda i: "".join(chr(97 + int(d)) for d in f"{i:03d}")
    rows = [(f"http://shop.org/{top}/{kind}/{name(i)}", int(kind == "offers"), i % 2) for top in ("a", "b") for kind in ("offers", "items") for i in range(60)]
    table = spark.createDataFrame(rows, "url string, truth int, held_out int")
    judged = judge_urls(table, [], bad=F.when(F.col("held_out") == 0, F.col("truth"))).collect()
    assert {r.template for r in judged} == {f"/{top}/{kind}/*" for top in "ab" for kind in ("offers", "items")}
    assert all((r.verdict == "block") == (r.truth == 1) for r in judged if r.held_out)


def test_branches_alike_lean_on_each_other(spark):
    """One bad page does not block a template, unless the branches beside it that look alike are bad too."""
    rows = [("http://one.org/x/1", 1)] + [(f"http://two.org/{b}/{i}", 1) for b in "abcd" for i in range(1 if b == "a" else 5)]
    judged = judge_urls(spark.createDataFrame(rows, "url string, bad int"), [], bad=F.col("bad")).collect()
    assert {(r.host, r.template): r.verdict for r in judged} == {
        ("one.org", "/x/*"): "allow", **{("two.org", f"/{b}/*"): "block" for b in "abcd"}}


def test_pages_label_their_urls(spark):
    text = "<p>" + "word " * 30 + "</p>"
    rows = [("http://a.org/1", text), ("http://a.org/2", "<script>" + "x " * 99 + "</script><p>few words</p>"), ("http://a.org/3", "<p>" + "$$ ** a " * 30),
            ("http://free-bets.org/4", text), ("http://alphabets.org/5", text), ("http://a.org/6", None), (None, ""), (None, None)]
    got = spark.createDataFrame(rows, "url string, html string").select(looks_bad().alias("bad")).collect()
    assert [r.bad for r in got] == [0, 1, 1, 1, 0, None, 1, None]


def test_very_deep_paths_and_clashing_columns(spark):
    deep = "http://d.org" + "/a" * 3000
    rows = [(deep, "mine", 1), (deep, "mine", 1), ("http://d.org", "mine", 2), ("http://d.org/", "mine", 3)]
    got = judge_urls(spark.createDataFrame(rows, "url string, template string, n int"), []).collect()
    assert sorted((r.n, r.template) for r in got) == [(1, "/a/a/a/a/a/a/a/a/**"), (1, "/a/a/a/a/a/a/a/a/**"), (2, "/"), (3, "/")]


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
