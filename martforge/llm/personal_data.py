"""Personal data in documents: fixed patterns, and a character tagger for what the patterns miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual forms. Their finds label the text on which the tagger is
trained, partly rewritten into other forms (spaces around an at sign, a phone
number without country code). The tagger reads characters in both directions
with an LSTM and weighs whole label sequences by their transitions. It works on
windows that overlap; each settles the labels of its middle, and spans are
formed on the text as a whole. A window without a digit or an at sign holds
nothing of these kinds, so it is not decoded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.shared import durable

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window; every second half window starts one, which settles the labels of its middle half.
WINDOW = 64
STEP = WINDOW // 2
#: Labelled windows to learn from, a third of them without personal data.
TRAINING_WINDOWS = 3000
#: Windows decoded at once.
DECODED_AT_ONCE = 4096

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]+")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9])*+")
#: Digits from which on a number that the patterns pass over may still be personal data, and so is no example of clean text.
FEWEST_DIGITS = 10

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, text: str, shortest_phone: int = 9) -> bool:
    """Whether a piece of text can be of its kind, by its numbers."""
    digits = NOT_DIGIT.sub("", text)
    if kind == "ip":
        parts = NOT_DIGIT.split(text)
        return len(parts) == 4 and all(p and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return shortest_phone <= len(digits) <= 15
    return "@" in text.strip("@ ")


def _emails(text: str):
    """Addresses, found from their at signs, so that long words cost nothing."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of everything that the patterns find, by start and kind; kinds may overlap."""
    found = list(_emails(text))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _characters(text: str) -> np.ndarray:
    """One byte for each code point; those outside ASCII count as question marks."""
    return np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)


#: Code for what lies outside a text, number of codes, and number of labels: outside a span, and start and rest of each kind.
OUTSIDE, CODES, LABELS = 128, 129, 2 * len(KINDS) + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(codes: np.ndarray, embed: np.ndarray, recur: np.ndarray) -> list[np.ndarray]:
    """Run an LSTM over ``codes`` (time by window). Returns hidden states, cells and gates of each step."""
    size = recur.shape[0]
    hidden = np.zeros((len(codes) + 1, codes.shape[1], size), dtype=embed.dtype)
    cells, gates = np.zeros_like(hidden), np.empty((len(codes), codes.shape[1], 4 * size), dtype=embed.dtype)
    for t, code in enumerate(codes):
        z = embed[code] + hidden[t] @ recur
        gates[t, :, :3 * size], gates[t, :, 3 * size:] = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        take, keep, show, new = np.split(gates[t], 4, axis=1)
        cells[t + 1] = keep * cells[t] + take * new
        hidden[t + 1] = show * np.tanh(cells[t + 1])
    return [hidden, cells, gates]


def _read_gradient(codes: np.ndarray, recur: np.ndarray, run: list[np.ndarray], on_hidden: np.ndarray) -> list[np.ndarray]:
    """Gradient of the embedding and the recurrent weights from that of the hidden states."""
    hidden, cells, gates = run
    on_gates = np.empty_like(gates)
    back, on_cell = np.zeros_like(hidden[0]), np.zeros_like(hidden[0])
    for t in range(len(codes) - 1, -1, -1):
        take, keep, show, new = np.split(gates[t], 4, axis=1)
        back, squashed = back + on_hidden[t], np.tanh(cells[t + 1])
        on_cell = on_cell + back * show * (1 - squashed**2)
        on_gates[t] = np.concatenate([on_cell * new * take * (1 - take), on_cell * cells[t] * keep * (1 - keep),
                                      back * squashed * show * (1 - show), on_cell * take * (1 - new**2)], axis=1)
        on_cell, back = on_cell * keep, on_gates[t] @ recur.T
    flat = on_gates.reshape(-1, on_gates.shape[2])
    chosen = np.zeros((codes.size, CODES), dtype=flat.dtype)
    chosen[np.arange(codes.size), codes.ravel()] = 1
    return [chosen.T @ flat, hidden[:-1].reshape(-1, hidden.shape[2]).T @ flat]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights: embedding and recurrence of each reading direction, label scores with their bias, and transitions."""

    weights: list[np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 5, size: int = 24) -> Tagger:
        draw = np.random.default_rng(seed)
        shapes = [(CODES, 4 * size), (size, 4 * size)] * 2 + [(2 * size, LABELS), (LABELS,), (LABELS, LABELS)]
        scales = [0.3, size**-0.5] * 2 + [(2 * size)**-0.5, 0, 0]
        return cls([(draw.standard_normal(s) * scale).astype(np.float32) for s, scale in zip(shapes, scales)])

    def _scores(self, codes: np.ndarray):
        ahead, back = _read(codes, *self.weights[:2]), _read(codes[::-1], *self.weights[2:4])
        both = np.concatenate([ahead[0][1:], back[0][:0:-1]], axis=2)
        return both @ self.weights[4] + self.weights[5], both, ahead, back

    def loss_and_gradient(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the label sequences, and its gradient in the order of the weights."""
        codes, labels, moves = windows.T, labels.T, self.weights[6]
        scores, both, ahead, back = self._scores(codes)
        steps, count = codes.shape
        before, after = np.empty_like(scores), np.zeros_like(scores)
        before[0] = scores[0]
        for t in range(1, steps):
            before[t] = _log_sum(before[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            after[t] = _log_sum(moves + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        total = _log_sum(before[-1], 1)
        on_scores = np.exp(before + after - total[:, None])
        pairs = before[:-1, :, :, None] + moves + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]
        on_moves = np.exp(pairs).sum(axis=(0, 1))
        at = np.arange(count)
        right = sum(scores[t, at, labels[t]] for t in range(steps)) + moves[labels[:-1], labels[1:]].sum(axis=0)
        for t in range(steps):
            on_scores[t, at, labels[t]] -= 1
        np.subtract.at(on_moves, (labels[:-1], labels[1:]), 1)
        on_scores, on_moves = on_scores / count, on_moves / count
        flat = on_scores.reshape(-1, LABELS)
        on_both = on_scores @ self.weights[4].T
        size = on_both.shape[2] // 2
        return float((total - right).mean()), [
            *_read_gradient(codes, self.weights[1], ahead, on_both[:, :, :size]),
            *_read_gradient(codes[::-1], self.weights[3], back, on_both[::-1, :, size:]),
            both.reshape(-1, 2 * size).T @ flat, flat.sum(axis=0), on_moves]

    def best_labels(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of every window."""
        scores, moves = self._scores(windows.T)[0], self.weights[6]
        came, best = np.empty(scores.shape, dtype=np.int8), scores[0]
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        found, at = np.empty(windows.shape, dtype=np.int8), np.arange(len(windows))
        found[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            found[:, t - 1] = came[t, at, found[:, t]]
        return found


def fit_tagger(windows: np.ndarray, labels: np.ndarray, steps: int = 360, batch: int = 50, rate: float = 0.02, seed: int = 5) -> Tagger:
    """Fit a tagger with Adam in ``steps`` batches, at a falling rate; the same input gives the same tagger."""
    tagger, draw = Tagger.fresh(seed), np.random.default_rng(seed)
    means, squares = ([np.zeros_like(w) for w in tagger.weights] for _ in range(2))
    order = np.empty(0, dtype=np.int64)
    for step in range(1, steps + 1):
        while len(order) < batch:
            order = np.concatenate([order, draw.permutation(len(windows))])
        chosen, order = order[:batch], order[batch:]
        slopes = tagger.loss_and_gradient(windows[chosen], labels[chosen])[1]
        for weight, slope, mean, square in zip(tagger.weights, slopes, means, squares):
            slope = np.clip(slope, -1, 1)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * 0.08 ** (step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return tagger


def label_text(length: int, spans: list[Span]) -> np.ndarray:
    """One label for each character: 0 outside, an odd number where a span starts and the next one inside it."""
    labels = np.zeros(length, dtype=np.int64)
    for kind, start, end in spans:
        if start < length and not labels[start:end].any():
            labels[start:end] = 2 * KINDS.index(kind) + 2
            labels[start] -= 1
    return labels


def labelled_spans(labels: np.ndarray) -> list[Span]:
    """Spans of a label sequence: runs of one kind, cut where a label says that a span starts."""
    kinds = (labels + 1) // 2
    starts = np.flatnonzero((kinds > 0) & ((np.diff(kinds, prepend=0) != 0) | (labels % 2 == 1)))
    ends = np.flatnonzero((kinds > 0) & (np.diff(kinds, append=0) != 0)) + 1
    return [(KINDS[kinds[s] - 1], int(s), int(min(ends[np.searchsorted(ends, s, side="right")], following)))
            for s, following in zip(starts, [*starts[1:], len(labels)])]


def rewritten(text: str, form: int) -> str:
    """A span's text in another form that the patterns miss; the first of each three forms leaves it as it is."""
    if "@" in text:
        return text.replace("@", ("@", " @ ", " @")[form % 3])
    if text.startswith("+"):
        return re.sub(r"^\+[0-9]+[ .-]?", "", text) if form % 3 else text
    if NOT_DIGIT.search(text) is None and form % 3:
        return (".", "  ")[form % 3 - 1].join(text[i:i + 4] for i in range(0, len(text), 4))
    return text


def training_window(text: str, spans: list[Span], at: int, draw: int) -> tuple[str, bytes]:
    """A window around position ``at`` with one label for each character, one span in it perhaps rewritten."""
    start = max(0, at - draw % STEP - 8)
    inside = [s for s in spans if s[2] > start and s[1] < start + WINDOW]
    changed = next((s for s in inside if s[1] >= start and s[1] == at), None)
    if changed:
        kind, begin, end = changed
        new = rewritten(text[begin:end], draw // STEP)
        moved = len(new) - (end - begin)
        text = text[start:begin] + new + text[end:end + WINDOW]
        inside = [(k, max(0, s - start) + (moved if s >= end else 0), e - start + (moved if s >= begin else 0))
                  for k, s, e in inside if s >= end or e <= begin or (k, s, e) == changed]
    else:
        text, inside = text[start:start + WINDOW], [(k, max(0, s - start), e - start) for k, s, e in inside]
    text = text[:WINDOW]
    return text, label_text(len(text), inside).astype(np.int8).tobytes()


def train_tagger(docs: DataFrame, training_windows: int = TRAINING_WINDOWS) -> Tagger:
    """Learn from at most ``training_windows`` windows of ``docs`` around what the patterns find and around short numbers.

    All texts are searched and the windows drawn by a hash, so reruns agree.
    Without any digit or at sign in the texts, the tagger is untrained.
    """

    def label(batches):
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py() or ""
                if not TRIGGER.search(text):
                    continue
                spans = pattern_spans(text)
                marked = np.zeros(len(text) + 1, dtype=bool)
                for _, start, end in spans:
                    marked[start:end] = True
                others = [m.start() for m in NUMBER.finditer(text)
                          if not marked[m.start()] and len(NOT_DIGIT.sub("", m.group())) < FEWEST_DIGITS]
                for held, places in ((True, [s[1] for s in spans]), (False, others)):
                    for at in places:
                        draw = hash((at, len(text), text[at:at + 8].encode()[0])) & 0x7FFFFFFF
                        rows.append((*training_window(text, spans, at, draw), held))
            texts, labels, held = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(texts, pa.string()), pa.array(labels, pa.binary()), pa.array(held, pa.bool_())],
                                  ["text", "labels", "held"])

    found = durable(docs.select("text").mapInArrow(label, "text string, labels binary, held boolean"))
    order = [F.xxhash64("text", "labels"), F.col("text")]
    rows = [r for held, share in ((True, 2 * training_windows // 3), (False, training_windows // 3))
            for r in found.where(F.col("held") == held).orderBy(*order).limit(share).coalesce(1).collect()]
    if not rows:
        return Tagger.fresh()
    windows, labels = np.full((len(rows), WINDOW), OUTSIDE), np.zeros((len(rows), WINDOW), dtype=np.int64)
    for i, row in enumerate(rows):
        windows[i, :len(row.text)] = _characters(row.text)
        labels[i, :len(row.text)] = np.frombuffer(row.labels, dtype=np.int8)
    return fit_tagger(windows, labels)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and characters of the windows of a text that hold a digit or an at sign."""
    holds = np.zeros(len(text) // STEP + 2, dtype=bool)
    for found in TRIGGER.finditer(text):
        holds[found.start() // STEP:found.start() // STEP + 2] = True
    numbers = np.flatnonzero(holds)
    codes = np.full(len(text) + 2 * WINDOW, OUTSIDE, dtype=np.uint8)
    codes[STEP:STEP + len(text)] = _characters(text)
    return (numbers - 1) * STEP, codes[numbers[:, None] * STEP + np.arange(WINDOW)]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text, those kept that can be of their kind."""
    places, found = [_windows(t) if TRIGGER.search(t) else (np.empty(0, np.int64), np.empty((0, WINDOW), np.uint8)) for t in texts], []
    windows = np.concatenate([w for _, w in places])
    parts = [tagger.best_labels(windows[i:i + DECODED_AT_ONCE]) for i in range(0, len(windows), DECODED_AT_ONCE)]
    decoded, used, quarter = np.concatenate(parts) if parts else None, 0, STEP // 2
    for text, (starts, _) in zip(texts, places):
        if not len(starts):
            found.append([])
            continue
        labels = np.zeros(len(text) + 2 * WINDOW, dtype=np.int8)
        middle = starts[:, None] + STEP + quarter + np.arange(STEP)
        labels[middle] = decoded[used:used + len(starts), quarter:quarter + STEP]
        used += len(starts)
        spans = []
        for kind, start, end in labelled_spans(labels[STEP:STEP + len(text)]):
            whole = text[start:end].rstrip()
            start, end = start + len(whole) - len(whole.lstrip()), start + len(whole)
            if is_valid(kind, text[start:end], shortest_phone=FEWEST_DIGITS):
                spans.append((kind, start, end))
        found.append(spans)
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, from its whole text.

    A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive) and
    ``by_pattern``. All spans of the patterns are kept; those of the tagger are
    added where they overlap none. Null and empty texts have no spans; repeated
    rows each get theirs; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def find(batches):
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts, rows = [t or "" for t in part.column(1).to_pylist()], []
                for text, added in zip(texts, tagged_spans(texts, tagger)):
                    sure = pattern_spans(text) if TRIGGER.search(text) else []
                    free = [a for a in added if all(a[2] <= s[1] or a[1] >= s[2] for s in sure)]
                    every = [(*s, True) for s in sure] + [(*a, False) for a in free]
                    rows.append([dict(zip(("kind", "start", "end", "by_pattern"), s))
                                 for s in sorted(every, key=lambda s: (s[1], KINDS.index(s[0])))])
                yield pa.record_batch([part.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def describe_spans(found: DataFrame) -> DataFrame:
    """Per document the number of pattern spans of each kind, a digest of them, and all spans as text."""
    sure = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(sure), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
