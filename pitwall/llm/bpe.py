"""Byte-level BPE encoding and decoding with a rank file.

A text is split into pre-tokens, and each pre-token's bytes are merged pair by pair, lowest rank
first and leftmost first among equal ranks.  The pairs that can merge wait in a queue with one
bucket of positions per merge rank; a two-level bitmap marks the filled buckets, so the next rank is
found by two find-first-set steps however long the pre-token is.  Parts form a linked list over the
byte positions; a queue entry whose pair has changed meanwhile is stale and skipped.  One merge costs
a heap step, so a pre-token of a million bytes takes seconds instead of hours.

Token ids travel as bytes: little-endian unsigned 32-bit integers, four bytes a token.

Defined results: a null text encodes to null, an empty text to no tokens; null ids decode to null.
Each row is encoded alone, so repeated rows give repeated results and an empty table an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank file's vocabulary splits a text into pre-tokens.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Coarser pieces that no pre-token crosses: a run of visible characters with the space before it, or white
#: space.  They repeat often and are found fast, so the split pattern only sees each of them once.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Encoded chunks a worker remembers before it starts afresh (about 150 bytes each).
MEMO_ENTRIES = 1_000_000
_BIT = [1 << i for i in range(256)]
#: Chunks of a text that lie in memory at a time.
_BLOCK_CHUNKS = 1 << 16


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    rank_of = ranks.get
    if (whole := rank_of(piece)) is not None:
        return [whole]
    n = len(piece)
    end = [*range(1, n + 1)]  # where the part that starts here ends, which is where the next one starts
    before = [*range(-1, n - 1)]  # where the part before the one that starts here starts
    waiting = [rank_of(piece[i:i + 2]) for i in range(n - 1)]  # rank of the pair whose first part starts here
    waiting.append(None)
    buckets: dict[int, list[int]] = {}  # rank -> heap of positions
    words: dict[int, int] = {}  # which of 256 neighbouring ranks have a bucket
    top = 0  # which words there are
    renewed = range(n)
    while True:
        for at in renewed:
            if (rank := waiting[at]) is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], at)
                continue
            buckets[rank] = [at]
            word = rank >> 8
            if word in words:
                words[word] |= _BIT[rank & 255]
            else:
                words[word] = _BIT[rank & 255]
                top |= 1 << word
        while top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            low = bits & -bits
            rank = (word << 8) + low.bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                at = heappop(bucket)
            else:
                at, = bucket
                del buckets[rank]
                if bits == low:
                    del words[word]
                    top ^= 1 << word
                else:
                    words[word] = bits ^ low
            if waiting[at] == rank:
                break
        else:
            break
        second = end[at]
        end[at] = third = end[second]
        waiting[second] = None
        if third < n:
            before[third] = at
            waiting[at] = rank_of(piece[at:end[third]])
        else:
            waiting[at] = None
        if at:
            left = before[at]
            waiting[left] = rank_of(piece[left:third])
            renewed = left, at
        else:
            renewed = at,
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class _Memo(dict):
    """Chunk of text -> its ids as bytes, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.split = ranks, regex.compile(pattern).findall

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I")
        word = chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha())  # the most common kind, never split
        for piece in (chunk,) if word else self.split(chunk):
            ids.extend(merge_bytes(piece.encode(), self.ranks))
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = ids.tobytes()
        return ids.tobytes()


@lru_cache(maxsize=2)
def _load(rank_file: bytes, pattern: str) -> tuple[_Memo, list[bytes]]:
    pairs = [line.split() for line in rank_file.splitlines() if line]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    return _Memo(ranks, pattern), vocabulary


def encode_text(text: str, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> bytes:
    encoded = _load(rank_file, pattern)[0].__getitem__
    if len(text) <= _BLOCK_CHUNKS:
        return b"".join(map(encoded, _CHUNK.findall(text)))
    chunks = (m[0] for m in _CHUNK.finditer(text))
    return b"".join(iter(lambda: b"".join(map(encoded, islice(chunks, _BLOCK_CHUNKS))), b""))


def decode_bytes(ids: bytes, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> bytes:
    vocabulary = _load(rank_file, pattern)[1]
    return b"".join(map(vocabulary.__getitem__, memoryview(ids).cast("I")))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _send_ranks(spark: SparkSession, rank_path: str | None) -> Broadcast[bytes]:
    """The rank file, read once and sent to the executors: under a megabyte."""
    with open(rank_path or default_rank_file(), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _column_function(spark: SparkSession, rank_path: str | None, pattern: str, convert):
    """An Arrow function that converts one column value by value."""
    ranks = _send_ranks(spark, rank_path)

    def apply(values: pa.Array) -> pa.Array:
        texts = (x.as_py() for x in values)  # one at a time: a batch may hold many long texts
        return pa.array([None if x is None else convert(x, ranks.value, pattern) for x in texts], pa.binary())

    # Not deterministic as far as the planner may know: it would otherwise copy the call into every use.
    return F.arrow_udf(apply, "binary").asNondeterministic()


def encode(df: DataFrame, text_col: str = "text", ids_col: str = "token_ids", rank_path: str | None = None,
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids_col``, the token ids of ``text_col``; a column that has this name already is replaced."""
    return df.withColumn(ids_col, _column_function(df.sparkSession, rank_path, pattern, encode_text)(df[text_col]))


def decode(df: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded", rank_path: str | None = None,
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids stand for; a column that has this name already is replaced."""
    return df.withColumn(bytes_col, _column_function(df.sparkSession, rank_path, pattern, decode_bytes)(df[ids_col]))


def tokenise(docs: DataFrame, rank_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Documents as token ids instead of text, with the digests of ``token_digests``.

    Encodes and decodes in one pass, so that only ids and digests leave the task.
    """
    ranks = _send_ranks(docs.sparkSession, rank_path)

    def apply(texts: pa.Array) -> pa.Array:
        ids, decoded = [], []
        for text in texts:
            ids.append(encode_text(text.as_py() or "", ranks.value, pattern))
            decoded.append(hashlib.sha256(decode_bytes(ids[-1], ranks.value, pattern)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                          ["token_ids", "decoded_sha256"])

    coded = F.arrow_udf(apply, "token_ids binary, decoded_sha256 string").asNondeterministic()
    return (docs.select("doc_id", "lang", "source", coded("text").alias("coded"))
            .select("doc_id", "lang", "source",
                    (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"), "coded.token_ids",
                    F.sha2("coded.token_ids", 256).alias("ids_sha256"), "coded.decoded_sha256"))


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of their decoded bytes.

    A null text counts as empty.
    """
    return tokenise(docs, rank_path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise every whole text of ``documents`` and prove the round trip by digests."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
