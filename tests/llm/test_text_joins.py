"""Decontamination and the similarity join against brute force, on made-up word salads."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from hostwatch.llm import decontamination, similarity
from hostwatch.llm.components import components

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def salad(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rng():
    return random.Random(11)


def check_windows(spark, docs, items, **options):
    found = decontamination.find_benchmark_windows(
        spark.createDataFrame(docs, "doc_id bigint, text string, n_words string, item_ids int"),
        spark.createDataFrame(items, "item_id bigint, text string"), **options).collect()
    windows = {}
    for item, text in items:
        words = TERM.findall((text or "").translate(LOWER))
        if item is not None and words:
            for at in range(max(1, len(words) - 9)):
                windows.setdefault(tuple(words[at:at + 10]), set()).add(str(item))
    want = []
    for doc, text, *_ in docs:
        words, hit, own = TERM.findall((text or "").translate(LOWER)), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    own |= ids
        want.append((doc, len(words), sorted(hit), sorted(own)))
    got = [(r.doc_id, r.n_words, [k for s in r.hit_spans for k in range(s.first, s.last + 1)], r.item_ids) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_windows_equal_brute_force(spark, rng):
    words = [f"w{k}" for k in range(30)] + ["é", "Über", "7"]
    items = [(k, salad(rng, words, rng.choice([1, 2, 3, 9, 10, 11, 25]))) for k in range(25)] + [(90, None), (91, " ,. "), (None, "w1"), (3, "w1 w2 w3")]
    docs = [(k, salad(rng, words, rng.choice([0, 1, 5, 40, 200])), "x", 1) for k in range(60)]
    for k in range(40):
        text = rng.choice(items[:25])[1]
        docs.append((100 + k, f"{salad(rng, words, rng.randint(0, 30))} -- {text.upper()}! {salad(rng, words, 3)}", None, None))
    docs += [(500, None, "x", 1), (501, "", "x", 1), (None, items[0][1], "x", 1), docs[-1]]
    check_windows(spark, docs, items)
    check_windows(spark, docs, items, block_windows=40)  # several passes give the same result


def test_one_block_of_windows_is_loaded_at_a_time(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c d")], "item_id bigint, text string")
    found = decontamination.find_benchmark_windows(docs, items, block_windows=1)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert found.first().item_ids == ["1", "2", "3"]


def test_no_items_or_no_documents(spark):
    check_windows(spark, [(1, "a b", "", 0)], [])
    check_windows(spark, [], [(1, "a b")])


def brute_components(texts):
    sets = {}
    for doc, text in texts:
        words = (text or "").translate(LOWER).split()
        sets[doc] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    first, links = {doc: doc for doc in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sorted(sets), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 75 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((first[a], first[b]))
            first = {doc: low if label == high else label for doc, label in first.items()}
    return {doc: (len(sets[doc]), first[doc], links[doc]) for doc in sets}


def test_components_and_links_equal_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(similarity, "PART_SETS", 16)  # so that groups have several blocks
    words = [f"w{k}" for k in range(400)]
    passage = salad(rng, words, 60)
    texts = [salad(rng, words, rng.choice([3, 5, 8, 60, 150])) for _ in range(60)]
    texts += [f"{passage} {salad(rng, words, rng.choice([4, 12, 30, 80]))}" for _ in range(60)]  # a passage that many share
    for base in (salad(rng, words, 200), salad(rng, words, 60)):
        for _ in range(60):  # near copies, some of which only link by way of others
            copy = base.split()
            for _ in range(rng.choice([0, 1, 2, 4, 7])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    chain = salad(rng, words, 100).split()
    for _ in range(25):  # each links with the next ones only
        chain = chain[6:] + salad(rng, words, 6).split()
        texts.append(" ".join(chain))
    texts += [None, "", " \n ", "W1 w2", "w1  W2", "a b c d e", "a b c d f", salad(rng, words, 20000)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id bigint, text string, node string, label int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similarity.similar_documents(docs).collect()}
    assert found == brute_components(rows)


def test_first_parts_of_sets_are_short():
    assert 176 <= similarity.prefix_length(700) <= 190  # linked sets of 700 may differ in 175 shingles each


def test_remaining_pairs_shuffle_the_matrix_once(spark):
    # Two sets that differ in their 60 rarest shingles.
    rows = [(k if k >= 60 else -k - 1000 * node, node, 700, k, node, *[0] * 8) for node in (1, 2) for k in range(similarity.prefix_length(700))]
    matrix = spark.createDataFrame(rows, "shingle bigint, node bigint, n bigint, place bigint, label bigint, "
                                   + ", ".join(f"{c} bigint" for c in similarity.OUTLINE))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = similarity.remaining_pairs(matrix)
        assert [tuple(r) for r in pairs.collect()] == [(1, 2)]
        plan = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("ReusedExchange") == 1


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "g"), (None, None), (2, None)]
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == [
        ("1", 2, "1"), ("1", 2, "1"), ("2", 0, "2"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "1")]
    assert similarity.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_rows_without_an_id_link_like_others(spark):
    moved = lambda n: " ".join(f"w{k}" for k in range(n, n + 48))  # 4 words apart they link, 8 words apart they don't
    rows = [(1, moved(0)), (None, moved(4)), (None, moved(4)), (2, moved(8)), (3, "w")]
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id, r.n_links) for r in found) == [("1", 1, 2), ("2", 1, 2), ("3", 3, 0), ("None", 1, 3), ("None", 1, 3)]


def test_components_of_chains_and_hubs(spark, tmp_path):
    edges = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (159, 158)]
    found = components(spark.createDataFrame(edges, "u bigint, v bigint"), str(tmp_path)).collect()
    assert {(r.node, r.label) for r in found} == {(k, 0) for k in range(61)} | {(k, 100) for k in range(100, 160)}


def test_outlines_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 900).astype(np.uint64)
    for size, common in ((0, 0), (1, 0), (40, 38), (400, 100), (600, 599)):
        one, other = values[:size], values[size - common:2 * size - common]
        bits = sum(int(x).bit_count() for x in (similarity.outline(one) ^ similarity.outline(other)).view(np.uint64))
        assert bits <= len(set(one.tolist()) ^ set(other.tolist()))
        assert size < 400 or common > 500 or bits > 2 * size // 7
