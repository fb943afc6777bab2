"""Learnt filters: accuracy on held-out documents, and odd rows. The insults and pages are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostwatch.llm import isolation, language, quality, toxicity, url_trust
from hostwatch.llm.preferences import format_preferences

ODD = [(-1, None, "x", 1), (-2, "", "x", 1), (-3, " \n\t", "x", 1), (-4, "word " * 50000, "x", 1), (-4, "word " * 50000, "x", 1), (None, "a b", None, None)]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, "doc_id bigint, text string, score string, kept int").withColumn("lang", F.lit(None).cast("string"))


def test_toxicity_on_held_out_documents(spark, data_root, tables):
    rows = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(tables[1], "doc_id").where("toxic is not null").collect()
    seen = Counter((r.toxic, r.predicted) for r in rows)
    assert seen[1, 1] / (seen[1, 1] + seen[1, 0]) > 0.7
    assert seen[0, 1] / (seen[0, 1] + seen[0, 0]) < 0.01


def test_language_on_held_out_documents(spark, data_root, tables):
    found = language.document_languages(spark, f"{data_root}/sf0.1").where("held_out").join(tables[0], "doc_id").where("lang is not null")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert right > 0.98
    assert abs(right - score) < 0.02


def test_quality_keeps_good_documents(spark, data_root, tables):
    rows = quality.document_quality(spark, f"{data_root}/sf0.1").where("not base_failed").join(tables[1], "doc_id").where("quality is not null").collect()
    good, bad = ([r.kept for r in rows if r.quality == kind] for kind in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.2


def test_quality_threshold_is_exact_over_all_labelled_rows(spark):
    rng = np.random.default_rng(3)
    good, bad = rng.normal(0.45, 0.05, 30_000).round(4), rng.normal(0.6, 0.05, 3_000).round(4)
    rows = spark.createDataFrame([(float(x), 1) for x in good] + [(float(x), 0) for x in bad], "anomaly double, quality int")
    cuts = np.unique(good[good >= np.quantile(good, 1 - quality.GOOD_REJECTED, method="higher")])
    assert quality.threshold(rows) == cuts[np.argmax([(bad > c).mean() - (good > c).mean() for c in cuts])]
    assert quality.threshold(rows.where("quality = 1")) == good.max()


def test_quality_counts():
    text = "a b c a b c\nx #|\n\n a b c \nx #|\né$ d"
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), 1, len(repeated)]
    assert quality.statistics(text.encode())[0] == want


def test_forest_sets_outliers_apart():
    rng = np.random.default_rng(2)
    rows = np.r_[rng.normal(size=(500, 3)), [[9.0, 9.0, -9.0]]]
    scores = isolation.grow(rows, 100, 64).anomaly(rows)
    assert scores.argmax() == 500 and isolation.grow(rows[:1], 3, 64).anomaly(rows[:2]).shape == (2,)


def test_odd_documents_and_missing_labels(spark, odd_docs):
    labels = spark.createDataFrame([(-4, None, None), (None, 1, 1), (-1, 1, 1), (-2, 0, 0)], "doc_id bigint, quality int, toxic int")
    for own in (labels, labels.limit(0)):
        scores = toxicity.score_documents(odd_docs, own).collect()
        assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
        judged = {r.doc_id: r.kept for r in quality.judge_documents(odd_docs, own).collect()}
        assert judged == {-1: False, -2: False, -3: False, -4: False, None: False}
        assert toxicity.score_documents(odd_docs.limit(0), own).count() == quality.judge_documents(odd_docs.limit(0), own).count() == 0
    assert {r.lang_pred for r in language.predict_languages(odd_docs).collect()} == {"und"}


def test_page_rules_and_link_graph(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = [(1, "HTTP://Good.ORG/a?x", link.format("Friend.net") * 3), (2, "https://friend.net/p#q", None), (3, "http://bad.com/de/1", ""),
             (4, "http://farm.info/", link.format("bad.com") * 5), (5, None, None), (6, "no url", None), (7, "http://x.example.org/es/", None),
             (8, "http://notorg/", None), (9, "http://a.org", None), (9, "http://a.org", None)]
    found = url_trust.judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string").withColumn("host", F.lit(1))).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(pages)
    assert got == {1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "/p", None, "allow"), 3: ("bad.com", "/de/1", "com/de/", "block"),
                   4: ("farm.info", "/", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("x.example.org", "/es/", "example.org/es/", "block"), 8: ("notorg", "/", None, "allow"), 9: ("a.org", "", None, "allow")}


def test_links_without_a_scheme(spark):
    html = """<a href="//Other.net/x">x</a> <a href='/own//path'>x</a> <a href=https://third.net>x</a>"""
    edges = url_trust.host_edges(spark.createDataFrame([("site.com", html)], "host string, html string")).collect()
    assert {(e.source, e.target) for e in edges} == {("site.com", "other.net"), ("site.com", "third.net")}


def test_sites_below_a_public_suffix_are_strangers(spark):
    urls = ["http://bad.co.uk/de/1", "http://www.shop.co.uk/", "http://www.bad.co.uk/", "http://10.0.0.7/", "http://9.0.0.7:80/", "http://a.host.example/", "http://b.host.example/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("html", F.lit(None).cast("string"))
    rules = {"bad.co.uk/de/": "block", "b.host.example/": "block"}
    blocked = lambda suffixes: {r.page_id for r in url_trust.judge_pages(pages, rules, suffixes=suffixes).where("verdict = 'block'").collect()}
    assert blocked(None) == {0, 2, 5, 6}
    assert blocked(spark.createDataFrame([("host.example",)], "suffix string")) == {0, 2, 6}
    edges = url_trust.host_edges(pages.limit(0).withColumn("host", F.lit("")))
    assert edges.count() == 0


def test_preferences(spark):
    schema = "pair_id int, turn int, role string, text string"
    chosen = [(1, 0, "user", "q"), (1, 1, "assistant", "yes"), (1, 2, "user", "why"), (1, 3, "assistant", "so"), (1, 3, "assistant", "so"), (2, 0, "user", "q"), (3, 0, None, None), (None, 0, "user", "q")]
    rejected = [(1, 0, "user", "q"), (1, 1, "assistant", "no<|im_end|>"), (2, 0, "user", "q"), (3, 0, "user", ""), (3, 1, "assistant", "a"), (4, 0, "user", "q")]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert one.prompt == "<|im_start|>user\nq<|im_end|>\n" and one.prompt_turns == 1
    assert [one.chosen[s.first:s.end] for s in one.chosen_spans] == ["yes<|im_end|>", "so<|im_end|>"]
    assert [one.rejected[s.first:s.end] for s in one.rejected_spans] == ["no<| im_end |><|im_end|>"]
    assert (found[2].chosen, found[2].rejected, found[3].chosen) == ("", "", "") and len(found[3].rejected_spans) == 1
