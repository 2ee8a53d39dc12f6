"""Byte-level BPE for whole corpora: every distinct word is encoded once, wherever it occurs.

Documents are cut into words (pre-tokens) in blocks of bounded size. A block
keeps its words' positions and sends out its distinct words. These are dealt
by word to all tasks, encoded, and their ids sent back to the blocks, which put
them in the places of the words. Only distinct words per block are shuffled,
so a very frequent word travels once per block.
"""

from __future__ import annotations

import base64
import collections
import functools
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.shared import durable

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text of one block; a longer document is a block of its own.
BLOCK_BYTES = 16 << 20
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Zstandard level of what blocks send and keep; they are written to disk twice.
COMPRESSION_LEVEL = 9
#: Joins words in a block; this byte never occurs in UTF-8.
SEPARATOR = b"\xff"


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file with one base64 token and its number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


#: Stand-ins for a letter, a number, white space and anything else.
STAND_INS = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\t", "": "!"}


@functools.cache
def differing_characters() -> dict[int, str]:
    """Characters that the tokenizer library and the splitting one put in different classes, each with a stand-in.

    The libraries know different versions of Unicode. Text that no pattern
    matches is dropped in encoding, which shows how the tokenizer sees each one.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    differing = {}
    seen = {"tokenizer": {}, "splitter": {}}
    for kind in list(STAND_INS)[:3]:
        encoding = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        seen["tokenizer"].update(dict.fromkeys(bytes(encoding.encode_ordinary(every)).decode(), kind))
        seen["splitter"].update(dict.fromkeys(regex.findall(kind, every), kind))
    for c in every:
        kind = seen["tokenizer"].get(c, "")
        if kind != seen["splitter"].get(c, ""):
            differing[ord(c)] = STAND_INS[kind]
    return differing


def splitter(pattern: str, differing: dict[int, str]):
    """Function that cuts a text as the tokenizer library does with ``pattern``, which may use letters, numbers and white space as classes."""
    whole = regex.compile(pattern)
    # Rare characters of the higher planes are all taken for unlike ones here, which keeps the search fast.
    unlike = re.compile("[%s\U00010000-\U0010ffff]" % "".join(re.escape(chr(c)) for c in differing if c < 0x10000))

    def split(text: str) -> list[str]:
        if text.isascii() or not unlike.search(text):
            return whole.findall(text)
        return [text[m.start():m.end()] for m in whole.finditer(text.translate(differing))]

    return split


def pack(values: np.ndarray) -> bytes:
    """Compressed 32-bit numbers. Most are small: they take one byte, larger ones are marked there and follow in full."""
    large = values[values >= 255].astype("<u4").view(np.uint8).reshape(-1, 4)
    data = len(values).to_bytes(8, "little") + np.minimum(values, 255).astype(np.uint8).tobytes() + large.T.tobytes()
    return zstandard.compress(data, COMPRESSION_LEVEL)


def unpack(data: bytes) -> np.ndarray:
    raw = zstandard.decompress(data)
    count = int.from_bytes(raw[:8], "little")
    values = np.frombuffer(raw, dtype=np.uint8, count=count, offset=8).astype(np.uint32)
    large = np.frombuffer(raw, dtype=np.uint8, offset=8 + count).reshape(4, -1) if len(raw) > 8 + count else np.empty((4, 0), np.uint8)
    values[values == 255] = np.ascontiguousarray(large.T).view("<u4").ravel()
    return values


def _block(number: int, ids: list, lengths: list[int], codes: list[np.ndarray], words: dict[str, int], shares: int) -> dict:
    """One block as a row: codes are ranks by frequency, words are grouped by the share they are dealt to."""
    codes = np.concatenate(codes) if codes else np.empty(0, dtype=np.uint32)
    by_count = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), dtype=np.uint32)
    rank[by_count] = np.arange(len(words))
    known = [w.encode() for w in words]
    dealt: list[list[bytes]] = [[] for _ in range(shares)]
    share = np.fromiter((zlib.crc32(known[i]) % shares for i in by_count), dtype=np.uint32, count=len(words))
    for i, s in zip(by_count.tolist(), share.tolist()):
        dealt[s].append(known[i])
    return {"block": number, "ids": ids, "lengths": pack(np.array(lengths, dtype=np.uint32)), "codes": pack(rank[codes]),
            "shares": pack(share), "words": [zstandard.compress(SEPARATOR.join(d), COMPRESSION_LEVEL) if d else None for d in dealt]}


def word_blocks(docs: DataFrame, pattern: str, shares: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents as blocks of word positions and distinct words. A null text is empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block bigint, ids array<{id_type}>, lengths binary, codes binary, shares binary, words array<binary>"

    differing = differing_characters()

    def cut(batches):
        find, first = splitter(pattern, differing), TaskContext.get().partitionId() << 32
        made, size, ids, lengths, codes, words = 0, 0, [], [], [], None
        arrow_schema = None
        for batch in batches:
            arrow_schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(batch.schema.types[0])), ("lengths", pa.binary()),
                                      ("codes", pa.binary()), ("shares", pa.binary()), ("words", pa.list_(pa.binary()))])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if words is None:
                    words = collections.defaultdict()
                    words.default_factory = words.__len__
                text = text.as_py() or ""
                found = find(text)
                ids.append(doc_id)
                lengths.append(len(found))
                codes.append(np.fromiter(map(words.__getitem__, found), dtype=np.uint32, count=len(found)))
                size += len(text)
                if size >= block_bytes:
                    yield pa.RecordBatch.from_pylist([_block(first + made, ids, lengths, codes, words, shares)], arrow_schema)
                    made, size, ids, lengths, codes, words = made + 1, 0, [], [], [], None
        if ids:
            yield pa.RecordBatch.from_pylist([_block(first + made, ids, lengths, codes, words, shares)], arrow_schema)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _encode_words(ranks, pattern: str):
    """Task that turns packed words into packed token counts and ids."""

    def encode(batches):
        encoding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            counts, ids = [], []
            for packed in batch.column(2).to_pylist():
                tokens = []
                for word in zstandard.decompress(packed).split(SEPARATOR):
                    if (found := known.get(word)) is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        found = known[word] = encoding._encode_single_piece(word)
                    tokens.append(found)
                counts.append(pack(np.fromiter(map(len, tokens), dtype=np.uint32, count=len(tokens))))
                ids.append(pack(np.array([i for t in tokens for i in t], dtype=np.uint32)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                                  ["block", "share", "counts", "ids"])

    return encode


def _assemble(batches):
    """Put the ids of a block's words in the places of the words."""
    for batch in batches:
        for row in batch.to_pylist():
            parts = sorted(row["parts"] or [], key=lambda p: p["share"])
            empty = np.empty(0, dtype=np.uint32)
            flat = np.concatenate([empty, *[unpack(p["ids"]) for p in parts]])
            sent = np.concatenate([empty, *[unpack(p["counts"]) for p in parts]]).astype(np.int64)
            order = np.argsort(unpack(row["shares"]), kind="stable")
            counts, starts = np.empty_like(sent), np.empty_like(sent)
            counts[order], starts[order] = sent, np.cumsum(sent) - sent
            codes, at = unpack(row["codes"]), 0
            ids, tokens, held = [], [], 0
            for doc_id, length in zip(row["doc_ids"], unpack(row["lengths"]).tolist()):
                words = codes[at:at + length]
                at += length
                n = counts[words]
                ends = np.cumsum(n)
                total = int(ends[-1]) if length else 0
                ids.append(doc_id)
                tokens.append(flat[np.repeat(starts[words] - ends + n, n) + np.arange(total)].astype(np.int32))
                held += total
                if held > 1 << 20:
                    yield _token_batch(ids, tokens, batch.schema.field("doc_ids").type.value_type)
                    ids, tokens, held = [], [], 0
            if ids:
                yield _token_batch(ids, tokens, batch.schema.field("doc_ids").type.value_type)


def _token_batch(ids: list, tokens: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens), pa.int32()))
    return pa.record_batch([pa.array(ids, id_type), lists], ["doc_id", "token_ids"])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``, without special tokens.

    Null and empty texts give an empty list. Repeated rows, repeated ids and
    null ids are encoded like any other row. Other columns are ignored.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = durable(word_blocks(docs, pattern, shares))
    sent = blocks.select("block", F.posexplode("words").alias("share", "packed")).where("packed IS NOT NULL")
    encoded = sent.repartition("share").mapInArrow(
        _encode_words(spark.sparkContext.broadcast(ranks), pattern), "block bigint, share int, counts binary, ids binary")
    # As many tasks as the input has parts, so that none grows with the corpus.
    tasks = max(shares, blocks.rdd.getNumPartitions())
    returned = encoded.repartition(tasks, "block").groupBy("block").agg(F.collect_list(F.struct("share", "counts", "ids")).alias("parts"))
    kept = blocks.select("block", F.col("ids").alias("doc_ids"), "lengths", "codes", "shares").repartition(tasks, "block")
    whole = kept.join(returned, "block", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return whole.drop("block").mapInArrow(_assemble, f"doc_id {id_type}, token_ids array<int>")


def _bytes_of(ids: np.ndarray, table: dict[int, bytes]) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def _id_arrays(column: pa.Array) -> list[np.ndarray]:
    return [ids.values.to_numpy() if ids.is_valid else np.empty(0, dtype=np.int32) for ids in column]


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``token_ids`` and the ``decoded`` bytes, by a lookup in the table of token bytes.

    The table has one row per vocabulary entry, so every task holds all of it.
    A null list decodes to no bytes.
    """
    table = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    def decode(batches):
        for batch in batches:
            texts = [_bytes_of(ids, table.value) for ids in _id_arrays(batch.column(1))]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {id_type}, token_ids array<int>, decoded binary")


def round_trip_digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count and SHA-256 of the ids (little-endian, 32 bits) and of the bytes they decode to.

    Two encodings can be compared by these digests alone, and the last one
    matches that of the text itself. Ids are decoded as in ``decode_documents``
    and the texts dropped at once.
    """
    table = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    def digest(batches):
        for batch in batches:
            found = _id_arrays(batch.column(1))
            yield pa.record_batch([
                batch.column(0), pa.array([len(ids) for ids in found], pa.int64()),
                pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in found], pa.string()),
                pa.array([hashlib.sha256(_bytes_of(ids, table.value)).hexdigest() for ids in found], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(
        digest, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
