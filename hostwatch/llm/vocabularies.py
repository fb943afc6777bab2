"""Tokenizer files on executors, and encoding by a table of distinct chunks.

Invented or natural, a text repeats its words. Each Python worker therefore keeps a bounded table from a
chunk of text to its encoding and asks the tokenizer library only for chunks that the table lacks. A text is
only cut where no token can cross, so the joined results equal those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Distinct chunks that a Python worker keeps, about 200 bytes each; a full table starts anew.
TABLE_CHUNKS = 1_000_000

_CUT = re.compile(r"(?= \S)")
_WHITE_AFTER_SPACE = re.compile(r" (?:\s|$)")
#: A word of Latin letters at the start of a chunk, up to its end or an ASCII character that is no letter.
_LATIN_WORD = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+(?=[\x00-\x40\x5B-\x60\x7B-\x7F]|$)")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + k) for k, b in enumerate(others)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file (a few MB at most), so that executors need no copy of it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class ChunkTable(dict):
    """Chunk to encoding, filled on demand and bounded."""

    def __init__(self, encode: Callable, size: int = TABLE_CHUNKS):
        super().__init__()
        self._encode, self._size = encode, size

    def __missing__(self, chunk):
        if len(self) >= self._size:
            self.clear()
        value = self[chunk] = self._encode(chunk)
        return value


@lru_cache(maxsize=4)
def loaded_tokenizer(data: bytes):
    """The tokenizer of a .json file, once per Python worker, without threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def loaded_pieces(data: bytes):
    """The processor of a SentencePiece model file, once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=data)


def chunk_rule(data: bytes) -> str:
    """Where a text may be cut without changing the tokens of a .json tokenizer.

    ``space``: before a space that stands before a word, for byte-level patterns in which a space opens the
    next token. ``white``: at all white space, for tokenizers that drop it. ``none``: nowhere.
    """
    spec = json.loads(data)
    if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens") or []):
        return "none"
    splitter, normalizer = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter["add_prefix_space"]:
        return "space" if normalizer is None else "none"
    first = (splitter.get("pretokenizers") or [{}])[0]
    drops_white = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
    steps = {x["type"] for x in (normalizer or {}).get("normalizers", [])}
    if drops_white and r"[^\s" in first["pattern"].get("Regex", "") and steps <= {"NFC", "Replace", "Lowercase"}:
        return "white"
    return "none"


def spaced_chunks(text: str) -> list[str]:
    """Cut before each space that a word follows; the chunks joined are the text."""
    if "\0" in text or _WHITE_AFTER_SPACE.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


def byte_level_encoder(data: bytes) -> Callable[[str], bytes]:
    """Encodes texts to little-endian unsigned 32-bit ids, through a table of distinct chunks.

    A word of Latin letters is one token candidate for every byte-level pattern, so it goes straight to the
    tokenizer's merges; what follows it in its chunk is looked up by itself.
    """
    tokenizer = loaded_tokenizer(data)
    merges, letters = tokenizer.model, byte_letters()

    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode(chunk: str) -> bytes:
        word = _LATIN_WORD.match(chunk)
        if not word:
            return packed(tokenizer.encode(chunk, add_special_tokens=False).ids)
        ids = packed([t.id for t in merges.tokenize(word[0].encode().decode("latin-1").translate(letters))])
        return ids + chunks[chunk[word.end():]] if word.end() < len(chunk) else ids

    if chunk_rule(data) != "space":
        return lambda text: packed(tokenizer.encode(text, add_special_tokens=False).ids)
    chunks = ChunkTable(encode)
    return lambda text: b"".join(map(chunks.__getitem__, spaced_chunks(text)))
