"""Cross-entropy difference: how much more a document resembles target text than text at large.

Two word-bigram models score each word, one counted over the target documents
and one over all. They share one vocabulary, smoothing and order, so the
difference of their losses says which corpus the word is more typical of.

Documents are counted in blocks. A block sends its distinct words and word
pairs, as hashes with their counts, to the tasks that add them up over the
whole corpus, and gets back how often each occurs in other blocks. So the models are
never in one place, and a very frequent word travels once per block.
"""

from __future__ import annotations

import collections
import math

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.bpe import pack, unpack
from martforge.llm.shared import durable

BLOCK_CHARS = 12 << 20
#: Words of the corpus for each task that adds up counts.
WORDS_PER_SHARE = 2_000_000
#: Counts that smoothing adds to each word, and the weight of the single-word model against the pairs seen.
WORD_PRIOR = 0.5
PAIR_PRIOR = 2.0


def pack_wide(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all lowest bytes first: the highest ones are mostly zero and take no room."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_wide(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_hashes(hashes: np.ndarray) -> bytes:
    """Compressed hashes in rising order, as the steps between them."""
    return pack_wide(np.diff(hashes, prepend=np.uint64(0)))


def unpack_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_wide(data), dtype=np.uint64)


def _cut(batches):
    """Blocks of documents: word codes, and the hash of each distinct word. Code 0 stands for the start of a text."""
    number = TaskContext.get().partitionId() << 32

    def row():
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))
        joined = np.concatenate(codes)
        rank = np.argsort(np.argsort(-np.bincount(joined, minlength=len(words))[1:], kind="stable")) + 1
        rank = np.concatenate([[0], rank])
        by_rank = np.empty_like(hashes)
        by_rank[rank] = hashes
        values = [number, ids, pack(np.array([len(c) for c in codes])), pack(rank[joined]), by_rank.tobytes()]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, (
            pa.int64(), pa.list_(id_type), pa.binary(), pa.binary(), pa.binary()))], ["block", "ids", "lengths", "codes", "hashes"])

    size, ids, codes, words = 0, [], [], None
    for batch in batches:
        id_type = batch.schema.types[0]
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if words is None:
                words = collections.defaultdict()
                words.default_factory = words.__len__
                words[""]
            text = text.as_py() or ""
            found = text.split()
            ids.append(doc_id)
            codes.append(np.fromiter(map(words.__getitem__, found), dtype=np.uint32, count=len(found)))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield row()
                number, size, ids, codes, words = number + 1, 0, [], [], None
    if ids:
        yield row()


class Grams:
    """Words and word pairs of one block, the same each time it is read."""

    def __init__(self, row: dict, shares: int):
        self.lengths = unpack(row["lengths"]).astype(np.int64)
        self.words = unpack(row["codes"]).astype(np.int64)
        hashes = np.frombuffer(row["hashes"], dtype=np.uint64)
        self.vocabulary = len(hashes)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.previous = np.concatenate([[0], self.words[:-1]])[:len(self.words)]
        self.previous[self.starts[self.lengths > 0]] = 0
        pairs, self.pair = np.unique(self.previous * self.vocabulary + self.words, return_inverse=True)
        first, second = np.divmod(pairs, self.vocabulary)
        mixed = (hashes[first] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[second]) * np.uint64(0xD6E8FEB86659FD93)
        self.hashes = np.concatenate([hashes & ~np.uint64(1), mixed | np.uint64(1)])
        self.target = np.zeros(len(self.lengths), dtype=bool)
        self.target[row["target"] or []] = True
        share = (self.hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
        self.order = np.argsort(self.hashes, kind="stable")
        self.ends = np.cumsum(np.bincount(share.astype(np.int64), minlength=shares))

    def counts(self, docs: np.ndarray) -> np.ndarray:
        """Occurrences of each word and pair in the chosen documents; the start of a text counts as a word."""
        chosen = np.repeat(docs, self.lengths)
        words = np.bincount(self.words[chosen], minlength=self.vocabulary)
        words[0] = docs.sum()
        return np.concatenate([words, np.bincount(self.pair[chosen], minlength=len(self.hashes) - self.vocabulary)])


    def own_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each word, the one before it and the pair occur in the same document."""
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        counts = []
        for values, size in ((self.words, self.vocabulary), (self.pair, len(self.hashes))):
            _, place, number = np.unique(owner * size + values, return_inverse=True, return_counts=True)
            counts.append(number[place])
        words, pairs = counts
        previous = np.concatenate([[1], words[:-1]])[:len(words)]
        previous[self.starts[self.lengths > 0]] = 1
        return words, previous, pairs


def _send(shares: int):
    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams = Grams(row, shares)
                every = grams.counts(np.ones(len(grams.lengths), dtype=bool))
                target = grams.counts(grams.target)
                parts = np.split(grams.order, grams.ends[:-1])
                target_words = int(grams.lengths[grams.target].sum())
                yield pa.record_batch([
                    pa.array([row["block"]] * shares, pa.int64()), pa.array(range(shares), pa.int32()),
                    pa.array([pack_hashes(grams.hashes[p]) for p in parts], pa.binary()),
                    *[pa.array([pack_wide(counts[p]) for p in parts], pa.binary()) for counts in (every, target)],
                    pa.array([len(grams.words)] * shares, pa.int64()), pa.array([target_words] * shares, pa.int64()),
                ], ["block", "share", "hashes", "every", "target", "all_words", "target_words"])

    return send


def _add_up(group):
    """Add up the words and pairs in one share, and tell each block what the others hold of its own, in its order.

    Every block has a row in every share, so each share knows the size of the
    corpus, and a block learns the whole vocabulary from the parts it gets back.
    """
    rows = group.to_pylist()
    hashes = [unpack_hashes(r["hashes"]) for r in rows]
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    elsewhere = []
    for name in ("every", "target"):
        own = np.concatenate([unpack_wide(r[name]) for r in rows]).astype(np.int64)
        totals = np.bincount(place, weights=own, minlength=len(distinct)).astype(np.int64)
        elsewhere.append(pa.array([pack_wide(n) for n in np.split(totals[place] - own, cuts)], pa.binary()))
    sizes = [sum(r["all_words"] for r in rows), sum(r["target_words"] for r in rows), int((distinct & np.uint64(1) == 0).sum())]
    return pa.table([group.column("block"), group.column("share"), *elsewhere, *[pa.array([n] * len(rows), pa.int64()) for n in sizes]],
                    ["block", "share", "every", "target", "all_words", "target_words", "vocabulary"])


def word_losses(word, previous, pair, words, vocabulary: int) -> np.ndarray:
    """Loss of words from the counts of the word, the one before it and the pair, and the number of all words."""
    alone = (word + WORD_PRIOR) / (words + WORD_PRIOR * vocabulary)
    return -np.log((pair + PAIR_PRIOR * alone) / (np.maximum(previous, pair) + PAIR_PRIOR))


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score every row of ``docs`` against the documents whose ``doc_id`` is in ``target_ids``.

    Returns ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss``
    (means per word, in nats) and ``score``, their difference: the lower, the
    closer to the target. A document is scored by the counts of all others, so
    target documents have no advantage. Texts without words,
    null ones included, have null losses. Repeated rows count each time; a
    document without an id is never a target.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = durable(docs.select("doc_id", "text").mapInArrow(
        _cut, f"block bigint, ids array<{id_type}>, lengths binary, codes binary, hashes binary"))
    shares = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 math.ceil((blocks.agg(F.sum(F.length("codes"))).first()[0] or 0) / WORDS_PER_SHARE))
    wanted = target_ids.select(F.col("doc_id").alias("target_id")).distinct()
    marks = blocks.select("block", F.posexplode("ids").alias("place", "doc_id")).join(
        wanted, F.col("doc_id") == F.col("target_id")).groupBy("block").agg(F.collect_list("place").alias("target"))
    marked = blocks.join(marks, "block", "left")

    sent = marked.mapInArrow(_send(shares), "block bigint, share int, hashes binary, every binary, target binary, "
                                            "all_words bigint, target_words bigint")
    totals = sent.groupBy("share").applyInArrow(
        _add_up, "block bigint, share int, every binary, target binary, all_words bigint, target_words bigint, vocabulary bigint")

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams, parts = Grams(row, shares), sorted(row["parts"], key=lambda p: p["share"])
                vocabulary, losses = sum(p["vocabulary"] for p in parts), []
                own_words, own_previous, own_pairs = grams.own_counts()
                for name, size, docs_in in (("target", "target_words", grams.target), ("every", "all_words", np.ones_like(grams.target))):
                    held = np.repeat(docs_in, grams.lengths)
                    words = parts[0][size] - held * np.repeat(grams.lengths, grams.lengths)
                    counts = np.empty(len(grams.hashes))
                    counts[grams.order] = np.concatenate([unpack_wide(p[name]) for p in parts])
                    counts += grams.counts(docs_in)
                    each = word_losses(counts[grams.words] - held * own_words, counts[grams.previous] - held * own_previous,
                                       counts[grams.vocabulary + grams.pair] - held * own_pairs, words, vocabulary)
                    sums = np.concatenate([[0], np.cumsum(each)])
                    losses.append(sums[grams.starts + grams.lengths] - sums[grams.starts])
                empty = grams.lengths == 0
                target, background = (x / np.maximum(grams.lengths, 1) for x in losses)
                yield pa.record_batch([
                    pa.array(row["ids"], batch.schema.field("ids").type.value_type), pa.array(grams.lengths),
                    *[pa.array(x, mask=empty) for x in (target, background, target - background)]],
                    ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    returned = totals.groupBy("block").agg(F.collect_list(F.struct(
        "share", "every", "target", "all_words", "target_words", "vocabulary")).alias("parts"))
    # Left joins alone, so that both uses of the marked blocks can share one shuffle of them.
    return marked.join(returned, "block", "left").mapInArrow(
        score, f"doc_id {id_type}, n_words bigint, target_loss double, background_loss double, score double")
