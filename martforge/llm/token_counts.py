"""Word-piece token counts by one pass over each word, without building the pieces.

Greedy longest-match tokenisation restarts after every piece. The automaton
avoids that: it is a trie of the vocabulary in which each node knows where
matching goes on when no longer piece fits (its failure link) and how many
pieces are complete by then. So every byte is read once.
"""

from __future__ import annotations

import collections

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from martforge.llm.bpe import SPLIT_PATTERN

#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


class LongestMatch:
    """Automaton over bytes. Node 0 starts a word, node 1 goes on within it."""

    def __init__(self, initial, continuing):
        self.steps: dict[int, int] = {}
        ends, depth = set(), {0: 0, 1: 0}
        by_depth = collections.defaultdict(list)
        for start, pieces in ((0, initial), (1, continuing)):
            for piece in pieces:
                node = start
                for byte in piece:
                    key = node << 8 | byte
                    if key not in self.steps:
                        child = self.steps[key] = len(depth)
                        depth[child] = depth[node] + 1
                        by_depth[depth[child]].append((node, byte, child))
                    node = self.steps[key]
                if node > 1:
                    ends.add(node)
        self.failure, self.complete = [-1] * len(depth), [0] * len(depth)
        for level in sorted(by_depth):
            for parent, byte, node in by_depth[level]:
                if node in ends:
                    self.failure[node], self.complete[node] = 1, 1
                    continue
                at, pieces = self.failure[parent], self.complete[parent]
                while at >= 0 and (at << 8 | byte) not in self.steps:
                    pieces += self.complete[at]
                    at = self.failure[at]
                if at >= 0:
                    self.failure[node], self.complete[node] = self.steps[at << 8 | byte], pieces

    def count(self, word: bytes) -> int:
        """Pieces of the word; a word that the vocabulary cannot cover is one unknown piece."""
        steps, failure, complete = self.steps, self.failure, self.complete
        node = pieces = 0
        for byte in word:
            while (child := steps.get(node << 8 | byte)) is None:
                pieces += complete[node]
                node = failure[node]
                if node < 0:
                    return 1
            node = child
        while node > 1:
            pieces += complete[node]
            node = failure[node]
            if node < 0:
                return 1
        return pieces


def token_counts(docs: DataFrame, initial, continuing, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs``.

    ``initial`` and ``continuing`` are the pieces that may start a word and go
    on within one, as bytes. Null and empty texts have no tokens. The automaton
    is as large as the vocabulary, and every task holds it.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatch(initial, continuing))

    def count(batches):
        find, pieces, known = regex.compile(pattern).findall, automaton.value.count, {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                total, found = 0, find(text.as_py() or "")
                for word in found:
                    if (n := known.get(word)) is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        n = known[word] = pieces(word.encode())
                    total += n
                words.append(len(found))
                tokens.append(total)
            yield pa.record_batch([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_tokens bigint")
