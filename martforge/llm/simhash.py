"""Near-duplicate documents by SimHash fingerprints, found through Golay code words.

A fingerprint of 64 bits is cut into three segments. Two fingerprints that
differ in at most two bits agree on at least one whole segment, and in the
next segment they differ in at most two bits. Decoding that segment and its
one-bit neighbours with the perfect binary Golay code gives one to six code
words, and two segments within two bits of each other always share one of
them. So (segment value, code word of the next segment) is a join key that
misses no link; the pairs found are verified on the whole fingerprint.
"""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.shared import durable

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Text whose words are held at once.
PIECE_BYTES = 1 << 20
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
HASH_SEED = 42

#: Width and offset of the three fingerprint segments; each fits the 23 bits of a code word.
SEGMENTS = ((22, 0), (21, 22), (21, 43))
#: Generator polynomial of the (23, 12) Golay code.
GOLAY_GENERATOR = 0b101011100011

#: Up to this many fingerprints under one key are compared pair by pair; larger groups link through shared neighbours.
PAIRED_GROUP = 64


def _words(text: bytes):
    """Words of a text, in lists that each cover about ``PIECE_BYTES`` of it."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + PIECE_BYTES)
        end = space.start() if space else len(text)
        yield WORD.findall(text[start:end])
        start = end


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the XXH64 values of all word shingles, A to Z in lower case; zero for a text without words."""
    digest, ones, total, words = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), 0, []
    for more in _words(text.translate(LOWER)):
        words = words[max(0, len(words) - shingle_words + 1):] + more if total else words + more
        if len(words) < shingle_words:
            continue
        joined = b" ".join(words)
        ends = list(itertools.accumulate(len(w) + 1 for w in words))
        hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[shingle_words - 1:])],
                          dtype=np.uint64)
        for start in range(0, len(hashes), 255):
            block = hashes[start:start + 255].view(np.uint8).reshape(-1, 8)
            ones += np.add.reduce(np.unpackbits(block, axis=1, bitorder="little"), axis=0, dtype=np.uint8)
        total += len(hashes)
    if not total:
        return digest(b" ".join(words), HASH_SEED) if words else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``fingerprint`` as a signed 64-bit number. A null text has no words."""

    def compute(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(t or b"", shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


@functools.cache
def golay_decoder() -> np.ndarray:
    """Message of the nearest code word for each of the 2^23 words; every word is within three bits of just one."""
    messages = np.arange(1 << 12, dtype=np.int64)
    remainder = messages << 11
    for bit in range(22, 10, -1):
        remainder = np.where(remainder >> bit & 1, remainder ^ GOLAY_GENERATOR << (bit - 11), remainder)
    code_words = messages << 11 | remainder
    nearest = np.empty(1 << 23, dtype=np.int16)
    for errors in range(4):
        for bits in itertools.combinations(range(23), errors):
            nearest[code_words ^ sum(1 << b for b in bits)] = messages
    return nearest


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of unsigned fingerprints, and for each key the position of its fingerprint in ``values``."""
    nearest, ball = golay_decoder(), np.array([0, *(1 << np.arange(23))], dtype=np.int64)
    parts = [(values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for width, at in SEGMENTS]
    keys, owners = [], []
    for i, part in enumerate(parts):
        near = np.sort(nearest[parts[(i + 1) % 3][:, None] ^ ball], axis=1).astype(np.int64)
        first = np.ones(near.shape, dtype=bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        rows, columns = np.nonzero(first)
        keys.append(i << 40 | part[rows] << 12 | near[rows, columns])
        owners.append(rows)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches):
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        keys, owners = golay_keys(values.view(np.uint64))
        yield pa.record_batch([pa.array(keys), pa.array(values[owners])], ["key", "fp"])


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that connect all within ``max_distance`` bits.

    Keys shared by a few fingerprints give pairs, which are verified. In a
    crowded key no pairs are formed: its fingerprints list the words within
    one bit of themselves. At most 65 distinct fingerprints can list the same
    word, and any two within two bits of each other do list one.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the code finds fingerprints that differ in at most two bits")
    keyed = distinct.select("fp").mapInArrow(_keyed, "key bigint, fp bigint")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = durable(keyed.join(sizes, "key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance

    few = shared.where(F.col("members") <= PAIRED_GROUP)
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & near).select("a", "b")

    crowded = shared.where(F.col("members") > PAIRED_GROUP).select("fp").distinct()
    neighbours = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit((1 << b) - (1 << 64 if b == 63 else 0)))
                                        for b in range(64)])
    meeting = crowded.select("fp", F.explode(neighbours).alias("word")).groupBy("word").agg(
        F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    met = meeting.select(F.explode("fps").alias("a"), "fps").select("a", F.explode("fps").alias("b")).where(
        (F.col("a") < F.col("b")) & near)
    return pairs.unionByName(met).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest document id reachable over links of at most
    ``max_distance`` differing bits. Texts without words, null ones included,
    have fingerprint zero and link like any other. Repeated rows stay repeated;
    a row with a null id gets its group, but never names one: a group of such
    rows alone has a null ``component_id``. Other columns of ``docs`` are ignored.
    """
    marked = durable(fingerprints(docs, shingle_words))
    distinct = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id"))
    roots = durable(connected_components(fingerprint_links(distinct, max_distance)))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("fp", "component_id")
    return marked.join(groups, marked["fingerprint"] == groups["fp"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id, columns unchanged.

    Of rows that repeat an id one stays. Rows with a null id cannot be named as
    copies and all stay.
    """
    groups = durable(near_duplicate_groups(docs, shingle_words, max_distance))
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = durable(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
