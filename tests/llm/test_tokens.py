"""Token output against the tokenizer libraries, on made-up texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from hostwatch.llm import pieces, token_counts, token_store
from hostwatch.llm import vocabularies as V

PARTS = ["don't", " ", "  ", "\n", "\t", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "́", "Ω", "日本", "word", "Word,", "'s", " '",
         " ", "　", "\x00", "\x1c", "▁", "12", "-", "!!", "ß", "ª", "·", "😀", "İ", "<s>", "ﬁ", "\r"]
TEXTS = [None, "", " ", "a b", "a  b ", "x" * 5000, "word " * 20000, "a b"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return TEXTS + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 12))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "other", -1, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int, content string").repartition(3)


def test_pieces_equal_the_library(docs, texts):
    path = V.tokenizer_path(pieces.MODEL)
    model = V.loaded_pieces(open(path, "rb").read())
    found = {r.doc_id: r for r in pieces.decode_documents(pieces.encode_documents(docs, path), path).collect()}
    for k, text in enumerate(texts):
        assert found[k].ids == model.encode(text or "")
        assert found[k].text == model.decode(found[k].ids)


def test_counts_equal_the_library_and_the_cache_only_grows_by_misses(spark, docs, texts, tmp_path):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        path = V.tokenizer_path(name)
        data = open(path, "rb").read()
        count = (lambda t: len(V.loaded_pieces(data).encode(t))) if name.endswith("model") else (
            lambda t: len(V.loaded_tokenizer(data).encode(t, add_special_tokens=False)))
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, f"{tmp_path}/cache").collect()}
        assert found == {k: (len((t or "").encode()), count(t or "")) for k, t in enumerate(texts)}
    before = spark.read.parquet(f"{tmp_path}/cache").count()
    more = docs.limit(5).union(spark.createDataFrame([(9999, "a new text", "", 0, "")], docs.schema))
    assert token_counts.count_tokens(more, V.tokenizer_path("word_bpe_49k.json"), f"{tmp_path}/cache").count() == 6
    assert spark.read.parquet(f"{tmp_path}/cache").count() == before + 1


def test_store_returns_all_ids_in_document_order(spark, docs, texts, tmp_path):
    path = V.tokenizer_path(token_store.TOKENIZER)
    token_store.write_tokens(docs, path, f"{tmp_path}/store", end_id=7)
    tokenizer, start = V.loaded_tokenizer(open(path, "rb").read()), 0
    found = {r.doc_id: r for r in token_store.read_tokens(spark, f"{tmp_path}/store").collect()}
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [7] for k, t in enumerate(texts)}
    for k in sorted(ids):
        assert (found[k].start, found[k].n_tokens) == (start, len(ids[k]))
        assert zlib.crc32(found[k].token_bytes) == zlib.crc32(np.array(ids[k], "<u4").tobytes())
        start += len(ids[k])
    wanted = [(k, p) for k in ids for p in {0, len(ids[k]) // 2, len(ids[k]) - 1, len(ids[k])}]
    at = token_store.tokens_at(spark, f"{tmp_path}/store", spark.createDataFrame(wanted, "doc_id bigint, position bigint"))
    assert {(r.doc_id, r.position): r.token for r in at.collect()} == {(k, p): ids[k][p] if p < len(ids[k]) else None for k, p in wanted}


def test_levels_keep_any_id():
    rng = np.random.default_rng(1)
    for size in (0, 1, 511, 512, 513, 5000):
        ids = (rng.integers(0, 2**32, size) >> rng.integers(0, 32, size)).astype("<u4")
        levels = token_store.to_levels(ids)
        assert (token_store.from_levels(levels) == ids).all()
        assert [token_store.token_at(levels, k) for k in range(size)] == ids.tolist()
        assert token_store.token_at(levels, size) is None


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert pieces.encode_documents(none, V.tokenizer_path(pieces.MODEL)).count() == 0
    assert token_counts.count_tokens(none, V.tokenizer_path("word_bpe_49k.json"), f"{tmp_path}/c").count() == 0
    token_store.write_tokens(none, V.tokenizer_path(token_store.TOKENIZER), f"{tmp_path}/s")
    assert token_store.read_tokens(spark, f"{tmp_path}/s").count() == 0


def test_registered_columns(spark, sf001):
    row = pieces.piece_round_trip(spark, sf001).orderBy("doc_id").first()
    assert row.n_tokens > 0 and len(row.ids_sha256) == len(hashlib.sha256().hexdigest())
    assert os.environ["TOKENIZER_DIR"] in V.tokenizer_path("x")
