"""Toxicity of texts from a small bidirectional recurrent network, trained in numpy.

Words enter the network as four numbers: how much likelier the word itself is in toxic
texts, and the highest, lowest and mean of the same measure over its character 4-grams,
so unseen forms of a known stem still count.  A gated recurrent unit reads the text in
each direction, attention pools the states of a window of words, and a logistic unit scores
the window.  A window starts at every word that has enough words after it, all windows are
scored, and the text gets the highest score.

The unit reads a text in blocks, each after a lead-in of the words before it (after it, in
the other direction), so blocks of many texts are read side by side.  Windows share the
states of their words: the sums that attention needs for all of them come from five
additions a word.

Labels belong to whole texts, so a toxic text teaches through the window that scores
highest so far, while every window of a clean text is clean.  While the network is
trained, each half of the labelled sample gets its word and character measures from the
other half, so that it learns how far they can be trusted.

Defined results: null and empty texts get the score of an empty window; rows keep their
columns, also when ids are null or repeated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshore.llm.labels import labelled_sample

#: Words in a window (a power of two), in a block and in a lead-in; units in each direction.
WINDOW, BLOCK, LEAD, UNITS = 32, 64, 16, 6
_WORD = re.compile(r"[^\W\d_]+")
_BLOCKS_AT_ONCE = 2048
#: How often a toxic text's window is learnt from; clean texts give three windows each.
_TOXIC_TURNS = 2
LONGEST_WORD = 200


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _letters(word: str) -> str:
    return "".join(_WORD.findall(word)).lower()


def _pieces(word: str) -> list[str]:
    """Parts of a run without spaces that are read as words; they share three letters, so that no 4-gram is lost."""
    letters = _letters(word)
    return [letters[i:i + LONGEST_WORD] for i in range(0, max(1, len(letters) - 3), LONGEST_WORD - 3)]


def _grams(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + 4] for i in range(max(1, len(marked) - 3))]


def log_odds(texts: Iterable[tuple[set[str], int]]) -> dict[str, float]:
    """For each item of at least three texts, the log of how much likelier it is in a toxic one.

    ``texts`` has the items and the label of each text."""
    counts, sizes, odds = (Counter(), Counter()), [0, 0], {}
    for items, label in texts:
        counts[label].update(items)
        sizes[label] += 1
    zeros, ones = counts
    for item in ones.keys() | zeros.keys():
        if ones[item] + zeros[item] >= 3:
            odds[item] = float(np.log((ones[item] + 0.5) / (sizes[1] + 1)) - np.log((zeros[item] + 0.5) / (sizes[0] + 1)))
    return odds


@dataclass
class Reading:
    """Word numbers of texts in blocks, each with the lead-ins on both sides.

    A text fills whole blocks, the rest of the last with number 0, and counts as ``WINDOW``
    words at least; ``first`` is where it starts among the words of all blocks."""

    blocks: np.ndarray
    first: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: list[np.ndarray]) -> Reading:
        words = np.array([max(len(row), WINDOW) for row in rows])
        counts, blocks = -(-words // BLOCK), []
        for row, count in zip(rows, counts):
            filled = np.zeros(count * BLOCK + 2 * LEAD, np.int32)
            filled[LEAD:LEAD + len(row)] = row
            blocks.append(np.lib.stride_tricks.sliding_window_view(filled, BLOCK + 2 * LEAD)[::BLOCK])
        return cls(np.concatenate(blocks), (np.cumsum(counts) - counts) * BLOCK, words)

    def starts(self) -> np.ndarray:
        """Whether a window starts at each word."""
        ends = np.append(self.first[1:], len(self.blocks) * BLOCK)
        return np.arange(ends[-1]) <= np.repeat(self.first + self.words - WINDOW, ends - self.first)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        """Word numbers of the windows at ``starts``, with the lead-ins on both sides."""
        text = np.searchsorted(self.first, starts, side="right") - 1
        at = starts[:, None] + np.arange(-LEAD, WINDOW + LEAD)
        inside = (at >= self.first[text, None]) & (at < (self.first + self.words)[text, None])
        own = self.blocks[:, LEAD:LEAD + BLOCK].reshape(-1)
        return np.where(inside, own[np.where(inside, at, 0)], 0)


def window_sums(x: np.ndarray) -> np.ndarray:
    """Sums of each ``WINDOW`` neighbours, by doubling, so that no large sums cancel out."""
    step = 1
    while step < WINDOW:
        x, step = x[:-step] + x[step:], 2 * step
    return x


@dataclass
class WordInputs:
    """The four numbers of each word."""

    words: dict[str, float]
    grams: dict[str, float]

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> WordInputs:
        def words() -> Iterator[tuple[set[str], int]]:
            return (({_letters(w) for w in set(t.split())}, int(y)) for t, y in zip(texts, labels))

        tables = [log_odds(words()), log_odds(({g for w in ws for g in _grams(w)}, y) for ws, y in words())]
        # Measures near zero say nothing, and leaving them out keeps the tables small.
        return cls(*({k: v / 4 for k, v in t.items() if abs(v) > 0.7} for t in tables))

    def of(self, word: str) -> tuple[float, float, float, float]:
        word = _letters(word)
        own = [self.grams.get(g, 0.0) for g in _grams(word)]
        return self.words.get(word, 0.0), max(own), min(own), sum(own) / len(own)


class Recurrence:
    """One direction: update and reset gates and a candidate, in that order."""

    def __init__(self, draw: np.random.Generator):
        self.w = draw.normal(0, 0.4, (4, 3 * UNITS)).astype(np.float32)
        self.u = draw.normal(0, 0.3, (UNITS, 3 * UNITS)).astype(np.float32)
        self.b = np.zeros(3 * UNITS, np.float32)

    def forward(self, gates: list[np.ndarray], keep: list | None = None) -> list[np.ndarray]:
        """States after each step; ``gates`` holds each step's input part of the gates."""
        h, states = np.zeros((len(gates[0]), UNITS), np.float32), []
        for x in gates:
            zr = _sigmoid(x[:, :2 * UNITS] + h @ self.u[:, :2 * UNITS])
            z, r = zr[:, :UNITS], zr[:, UNITS:]
            c = np.tanh(x[:, 2 * UNITS:] + (r * h) @ self.u[:, 2 * UNITS:])
            new = h + z * (c - h)
            if keep is not None:
                keep.append((h, z, r, c))
            h = new
            states.append(h)
        return states

    def backward(self, inputs: list[np.ndarray], kept: list, slopes: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of w, u and b from those of all states."""
        dw, du, db = np.zeros_like(self.w), np.zeros_like(self.u), np.zeros_like(self.b)
        ahead = np.zeros_like(slopes[0])
        for x, (h, z, r, c), slope in zip(inputs[::-1], kept[::-1], slopes[::-1]):
            d = slope + ahead
            dc = d * z * (1 - c * c)
            back = dc @ self.u[:, 2 * UNITS:].T
            dzr = np.hstack([d * (c - h) * z * (1 - z), back * h * r * (1 - r)])
            gates = np.hstack([dzr, dc])
            dw += x.T @ gates
            db += gates.sum(0)
            du[:, :2 * UNITS] += h.T @ dzr
            du[:, 2 * UNITS:] += (r * h).T @ dc
            ahead = d * (1 - z) + back * r + dzr @ self.u[:, :2 * UNITS].T
        return [dw, du, db]


class ToxicityModel:
    def __init__(self, inputs: WordInputs, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.inputs = inputs
        self.sides = [Recurrence(draw), Recurrence(draw)]
        self.attention = draw.normal(0, 0.3, 2 * UNITS).astype(np.float32)
        self.out = draw.normal(0, 0.3, 2 * UNITS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _weight(self, states: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(states @ self.attention, -30, 30))

    def score(self, table: np.ndarray, reading: Reading) -> np.ndarray:
        """The score of the window that starts at each word, -1 where none does; ``table`` has
        each word's part of the gates."""
        width, weights, pulls = 3 * UNITS, [], []
        for start in range(0, len(reading.blocks), _BLOCKS_AT_ONCE):
            steps = [table[column] for column in reading.blocks[start:start + _BLOCKS_AT_ONCE].T]
            ahead = self.sides[0].forward([s[:, :width] for s in steps[:-LEAD]])[LEAD:]
            back = self.sides[1].forward([s[:, width:] for s in steps[:LEAD - 1:-1]])[:LEAD - 1:-1]
            states = np.concatenate([np.stack(ahead), np.stack(back)], axis=2)
            weight = self._weight(states)
            weights.append(weight.T.reshape(-1))
            pulls.append((weight * (states @ self.out)).T.reshape(-1))
        scores = _sigmoid(window_sums(np.concatenate(pulls)) / window_sums(np.concatenate(weights)) + self.bias)
        return np.where(reading.starts(), np.append(scores, np.zeros(WINDOW - 1, np.float32)), -1)

    def gates(self, words: np.ndarray) -> np.ndarray:
        return np.hstack([words @ side.w + side.b for side in self.sides]).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*(p for s in self.sides for p in (s.w, s.u, s.b)), self.attention, self.out, self.bias]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss over windows ``x`` (window, step, input), lead-ins included."""
        steps = [x[:, t] for t in range(WINDOW + 2 * LEAD)]
        onward, backward = steps[:-LEAD], steps[:LEAD - 1:-1]
        kept: list[list] = [[], []]
        ahead = self.sides[0].forward([s @ self.sides[0].w + self.sides[0].b for s in onward], kept[0])[LEAD:]
        back = self.sides[1].forward([s @ self.sides[1].w + self.sides[1].b for s in backward], kept[1])[:LEAD - 1:-1]
        states = np.concatenate([np.stack(ahead), np.stack(back)], axis=2)
        weight = self._weight(states)
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        score = _sigmoid(pooled @ self.out + self.bias)
        error = ((score - y) / len(y)).astype(np.float32)
        dpooled = error[:, None] * self.out
        pull = weight * np.einsum("tnu,nu->tn", states - pooled, dpooled)
        dstates = weight[:, :, None] * dpooled + pull[:, :, None] * self.attention
        none = [np.zeros((len(y), UNITS), np.float32)] * LEAD
        first = self.sides[0].backward(onward, kept[0], none + list(dstates[:, :, :UNITS]))
        second = self.sides[1].backward(backward, kept[1], none + list(dstates[::-1, :, UNITS:]))
        return [*first, *second, np.einsum("tn,tnu->u", pull, states), pooled.T @ error, error.sum(keepdims=True)]

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, updates: int = 600, seed: int = 3) -> ToxicityModel:
        """Trains with Adam; each text enters with the word measures of the other half."""
        half = np.arange(len(texts)) % 2
        model = cls(WordInputs.fit(texts, labels), seed)
        if len(set(labels.tolist())) < 2:
            model.bias[:] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
            return model
        rows, tables, before = [np.empty(0)] * len(texts), [], 0
        for side in (0, 1):
            reader = TextScorer(model, WordInputs.fit([t for t, a in zip(texts, half) if a != side], labels[half != side]))
            for i in np.flatnonzero(half == side):
                rows[i] = reader.read(texts[i]) + before
            tables.append(reader.words())
            before += len(tables[-1])
        reading, words, y = Reading.of(rows), np.concatenate(tables), labels
        starts = np.flatnonzero(reading.starts())
        owner = np.searchsorted(reading.first, starts, side="right") - 1
        clean = starts[y[owner] == 0]
        draw = np.random.default_rng(seed)
        means = [np.zeros_like(p) for p in model.parameters()]
        squares = [np.zeros_like(p) for p in model.parameters()]
        own = words[reading.blocks[:, LEAD:LEAD + BLOCK]][:, :, :2].max(axis=2).reshape(-1)
        score, turn = window_sums(own)[starts], 0
        while turn < updates:
            # Of each text its highest window, and for clean texts two more at random.
            order = np.lexsort((-score, owner))
            top = starts[order[np.concatenate([[True], np.diff(owner[order]) > 0])]]
            chosen = np.concatenate([np.repeat(top, np.where(y == 1, _TOXIC_TURNS, 1)), draw.choice(clean, min(len(clean), 2 * int((y == 0).sum())), replace=False)])
            draw.shuffle(chosen)
            for batch in np.array_split(chosen, max(1, len(chosen) // 64)):
                turn += 1
                labelled = y[np.searchsorted(reading.first, batch, side="right") - 1]
                for p, g, m, s in zip(model.parameters(), model.gradients(words[reading.windows(batch)], labelled), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= 0.01 * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.99 ** turn)) + 1e-7)
            score = model.score(model.gates(words), reading)[starts]
        return model


class TextScorer:
    """Scores texts in batches and remembers words it has met."""

    MOST_WORDS = 600_000

    def __init__(self, model: ToxicityModel, inputs: WordInputs | None = None):
        self.model, self.inputs = model, inputs or model.inputs
        self._start()

    def _start(self) -> None:
        self.numbers: dict[str, int] = {}
        self._inputs: list[tuple[float, float, float, float]] = [(0.0, 0.0, 0.0, 0.0)]
        self._rows: dict[tuple[float, float, float, float], int] = {self._inputs[0]: 0}

    def words(self) -> np.ndarray:
        return np.array(self._inputs, np.float32)

    def _number(self, word: str) -> int:
        # Words with equal inputs share a row, so the table stays small.
        own = self.inputs.of(word)
        row = self._rows.get(own)
        if row is None:
            row = self._rows[own] = len(self._inputs)
            self._inputs.append(own)
        self.numbers[word] = row
        return row

    def read(self, text: str | None) -> np.ndarray:
        """The numbers of a text's words."""
        known = self.numbers
        words = [piece for word in (text or "").split() for piece in ((word,) if len(word) <= LONGEST_WORD else _pieces(word))]
        return np.array([known[w] if w in known else self._number(w) for w in words], np.int32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text."""
        if len(self.numbers) > self.MOST_WORDS or len(self._inputs) > self.MOST_WORDS:
            self._start()
        best, waiting, held = [np.empty(0)], [], 0
        for i, text in enumerate(texts):
            waiting.append(self.read(text))
            held += len(waiting[-1]) // BLOCK + 1
            if held >= _BLOCKS_AT_ONCE or i == len(texts) - 1:
                reading = Reading.of(waiting)
                scores = self.model.score(self.model.gates(self.words()), reading)
                best.append(np.maximum.reduceat(scores, reading.first).astype(float))
                waiting, held = [], 0
        return np.concatenate(best)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Fits on at most ``per_class`` documents of each label, outside the held-out third."""
    rows = sorted((r.text, r.label) for r in labelled_sample(docs, labels, "toxic", per_class).collect())
    np.random.default_rng(1).shuffle(rows)
    return ToxicityModel.fit([str(t) for t, _ in rows], np.array([int(y) for _, y in rows], int))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(model)
        for batch in batches:
            found = scorer.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; columns stay as they are."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(model)
        for batch in batches:
            yield batch.filter(pa.array(scorer.score(batch.column("text").to_pylist()) < threshold))

    return docs.mapInArrow(keep, docs.schema)
