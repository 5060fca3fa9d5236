"""Toxicity of texts by a small convolutional network over their words.

A word is the sum of learned vectors for the whole word and for its beginnings, so
that inflected forms count too.  Filters look at one, two and three words in a row,
and each passes on its strongest answer anywhere in the text.  The network is trained
with NumPy on a bounded sample of labelled texts, and scores texts of any length whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.samples import sample_texts
from martforge.llm.word_arrays import ALPHANUMERIC, find_words, pieces, run_hashes, seeds

#: Bytes of the beginnings of words that have vectors of their own.
BEGINNINGS = (4, 5, 6, 8)
DIMENSIONS, WIDTHS, FILTERS = 8, (1, 2, 3), 8
#: Empty words behind each text, so that every filter finds room in it and none sees two texts at once.
GAP = max(WIDTHS)
#: Most texts of each label that are learned from.
TEXTS_PER_LABEL = 2000
#: Words and beginnings in fewer texts of the sample have no vector.
LEAST_TEXTS = 2
EPOCHS, BATCH, RATE, DECAY = 8, 32, 0.05, 1e-4
#: Longer texts are scored, but not learned from.
MOST_CHARACTERS = 200_000
#: One text in this many is held out from a first training to calibrate thresholds.
HELD_OUT = 3
#: Labelled texts of both kinds that a language needs for a threshold of its own.
LEAST_LABELLED = 20
#: Scores are shifted so that this is the best threshold over all languages.
THRESHOLD = 0.7

_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTES = seeds(256, family=5)


def word_parts(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and its beginnings, one row for each word, and the range of words of each text.

    Words are runs of letters and digits; A-Z are folded to lower case.  A beginning
    that would be the whole word is 0.
    """
    words = find_words(raw, offsets, ALPHANUMERIC)
    ends = [np.minimum(words.ends, words.starts + length) for length in BEGINNINGS]
    begun = run_hashes(_BYTES[_LOWER[raw]], np.tile(words.starts, len(ends)), np.concatenate(ends)).reshape(len(ends), -1)
    begun[np.array([end == words.ends for end in ends]).reshape(begun.shape)] = 0
    return (np.concatenate([words.hashes[None], begun]).T >> np.uint64(32)).astype(np.uint32), words.bounds


@dataclass
class Network:
    """Vectors of known hashes (the first belongs to all others), filters and output weights."""

    known: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)
    biases: np.ndarray = field(default_factory=lambda: np.zeros((len(WIDTHS), FILTERS), np.float32))
    output: np.ndarray = field(default_factory=lambda: np.zeros((len(WIDTHS), FILTERS), np.float32))
    offset: float = 0.0

    def rows(self, parts: np.ndarray) -> np.ndarray:
        """Where the vectors of hashes stand."""
        place = np.minimum(np.searchsorted(self.known, parts), len(self.known) - 1)
        return np.where(self.known[place] == parts, place, 0).astype(np.int32)

    def strongest(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Answers of all filters to each text, the word at which they are strongest, and the words' vectors."""
        place = np.arange(len(rows)) + np.repeat(np.arange(len(bounds) - 1) * GAP, np.diff(bounds))
        starts = bounds + np.arange(len(bounds)) * GAP
        words = np.zeros((starts[-1] + GAP, DIMENSIONS), np.float32)
        words[place] = sum(self.vectors.take(part, axis=0) for part in rows.T)
        answers = np.zeros((len(WIDTHS), len(bounds) - 1, FILTERS), np.float32)
        where = np.zeros(answers.shape, np.int64)
        for i, width in enumerate(WIDTHS):
            heard = sum(words[k:starts[-1] + k] @ self.filters[i][k] for k in range(width))
            for text, (start, end) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                where[i, text] = start + heard[start:end - width + 1].argmax(axis=0)
                answers[i, text] = heard[where[i, text], np.arange(FILTERS)]
        return answers, where, words

    def score(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-odds that texts are toxic."""
        answers, _, _ = self.strongest(rows, bounds)
        return np.einsum("wtf,wf->t", np.maximum(answers + self.biases[:, None], 0), self.output) + self.offset


def evidence(rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """How clearly each known hash is tied to toxic texts (above 0) or others (below)."""
    texts = np.repeat(np.arange(len(labels)), np.diff(bounds))
    seen = np.zeros((2, count))
    for part in rows.T:
        pairs = np.unique(part.astype(np.int64) * len(labels) + texts)
        np.add.at(seen, (labels[pairs % len(labels)].astype(int), pairs // len(labels)), 1)
    total, share = seen.sum(axis=0), labels.mean()
    expected = np.stack([total * (1 - share), total * share])
    gain = 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(axis=0)
    out = np.sign(seen[1] - expected[1]) * np.sqrt(np.maximum(gain, 0))
    out[0] = 0
    return out


def train(known: np.ndarray, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> Network:
    """Fit a network to texts with labels 0 and 1; both labels weigh the same."""
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.05, (len(known), DIMENSIONS)).astype(np.float32)
    # half of the dimensions start with what the counts say
    vectors[:, :DIMENSIONS // 2] += evidence(rows, bounds, labels, len(known))[:, None].astype(np.float32) / 5
    vectors[0] = 0
    net = Network(known, vectors, [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS])
    net.output = np.abs(random.normal(0, 0.3, net.output.shape)).astype(np.float32)
    for kernel in net.filters:
        kernel[:, :DIMENSIONS // 2] = np.abs(kernel[:, :DIMENSIONS // 2])
    weights = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    dense = [*net.filters, net.biases, net.output]
    squares, vector_squares = [np.full(p.shape, 1e-2, np.float32) for p in dense], np.full(len(known), 1e-2, np.float32)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for first in range(0, len(order), BATCH):
            texts = order[first:first + BATCH]
            own = np.concatenate([rows[bounds[t]:bounds[t + 1]] for t in texts])
            own_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[texts])])
            answers, where, words = net.strongest(own, own_bounds)
            active = np.maximum(answers + net.biases[:, None], 0)
            logits = np.einsum("wtf,wf->t", active, net.output) + net.offset
            error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[texts]) * weights[texts] / len(texts)).astype(np.float32)
            back = (active > 0) * net.output[:, None] * error[None, :, None]

            word_slopes = np.zeros_like(words)
            slopes = []
            for i, width in enumerate(WIDTHS):
                slope = np.zeros_like(net.filters[i])
                for k in range(width):
                    seen = words[where[i] + k]
                    slope[k] = np.einsum("tfd,tf->df", seen, back[i])
                    np.add.at(word_slopes, where[i] + k, back[i][:, :, None] * net.filters[i][k].T[None])
                slopes.append(slope + DECAY * net.filters[i])
            slopes += [back.sum(axis=1), np.einsum("wtf,t->wf", active, error) + DECAY * net.output]
            for value, slope, square in zip(dense, slopes, squares, strict=True):
                square += slope ** 2
                value -= RATE * slope / np.sqrt(square)
            net.offset -= RATE * float(error.sum())

            touched = np.flatnonzero(np.abs(word_slopes).any(axis=1))
            starts = own_bounds + np.arange(len(own_bounds)) * GAP
            text = np.searchsorted(starts, touched, "right") - 1
            inside = touched - starts[text] < np.append(np.diff(own_bounds), 0)[text]
            touched, text = touched[inside], text[inside]
            for part in own[touched - text * GAP].T:
                np.add.at(vector_squares, part, (word_slopes[touched] ** 2).mean(axis=1))
                np.add.at(net.vectors, part, -RATE * word_slopes[touched] / np.sqrt(vector_squares[part])[:, None])
            net.vectors[0] = 0
    return net


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the best balance of precision and recall (F1), halfway between two scores."""
    order = np.argsort(-scores, kind="stable")
    scores, caught = scores[order], np.cumsum(labels[order])
    quality = 2 * caught / (np.arange(1, len(scores) + 1) + labels.sum())
    quality[:-1][scores[:-1] == scores[1:]] = 0
    last = int(quality.argmax())
    return float(scores[last] + scores[min(last + 1, len(scores) - 1)]) / 2


@dataclass
class ToxicityModel:
    """A trained network and the least scores of toxic texts, in all languages and in some."""

    network: Network | None
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, text: Column) -> Column:
        """Likelihood (0 to 1) that a text is toxic; null counts as empty."""
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [np.zeros(0)]
                for _, raw, offsets in pieces(texts):
                    parts, bounds = word_parts(raw, offsets)
                    odds = self.network.score(self.network.rows(parts), bounds) + self.shift
                    found.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
                yield pa.array(np.concatenate(found), pa.float64())

        if self.network is None:
            return F.lit(0.0)
        return F.arrow_udf(run, "double")(F.coalesce(text, F.lit("")))

    def threshold(self, lang: Column) -> Column:
        """The least score of toxic texts in a language; null and other languages get the common one."""
        own = F.create_map(*[F.lit(value) for pair in self.thresholds.items() for value in pair])
        return F.coalesce(own[lang], F.lit(THRESHOLD)) if self.thresholds else F.lit(THRESHOLD)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text``, ``lang`` and ``label`` (1 for toxic, else 0).

    Learns from at most 2,000 texts of each label, which are chosen by their hash, and
    from none over 200,000 characters.  The language only serves to calibrate thresholds;
    it is no input of a score.  Rows without text or label are left out.  Unless both
    labels occur, every score is 0.
    """
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for _, raw, offsets in pieces(texts):
                parts, bounds = word_parts(raw, offsets)
                found += [parts[start:end].tobytes() for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.array(found, pa.binary())

    usable = labelled.where((F.length("text") <= MOST_CHARACTERS) & F.col("label").isin(0, 1))
    sample = sample_texts(usable, TEXTS_PER_LABEL, ["lang"]).select(
        "label", "lang", F.xxhash64("text").alias("key"), F.arrow_udf(hashes, "binary")("text").alias("parts")).collect()
    sample.sort(key=lambda row: (row["key"], row["label"]))
    labels = np.array([row["label"] for row in sample], float)
    if len(set(labels)) < 2:
        return ToxicityModel(None)
    langs = np.array([row["lang"] or "" for row in sample])
    width = len(BEGINNINGS) + 1
    bounds = np.concatenate([[0], np.cumsum([len(row["parts"]) // (4 * width) for row in sample])])
    parts = np.frombuffer(b"".join(row["parts"] for row in sample), np.uint32).reshape(-1, width)
    del sample
    texts = np.repeat(np.arange(len(labels)), np.diff(bounds))
    # column by column, as equal words have equal hashes in the same column only
    known = [np.zeros(1, np.uint32)]
    for part in parts.T:
        hashed, seen = np.unique(np.unique(part.astype(np.int64) * len(labels) + texts) // len(labels), return_counts=True)
        known.append(hashed[(seen >= LEAST_TEXTS) & (hashed > 0)].astype(np.uint32))
    known = np.unique(np.concatenate(known))
    rows = np.stack([Network(known, np.zeros((0, 0))).rows(part) for part in parts.T], axis=1)
    del parts

    # toxic and other texts are held out in turn, so that both parts have some of either
    turn = np.zeros(len(labels), int)
    for label in (0, 1):
        turn[labels == label] = np.arange((labels == label).sum()) % HELD_OUT
    held, words = turn == 0, turn[texts] == 0
    tested = labels[held]
    if len(set(tested)) < 2 or len(set(labels[~held])) < 2:
        return ToxicityModel(train(known, rows, bounds, labels))
    lengths = np.diff(bounds)
    first = train(known, rows[~words], np.concatenate([[0], np.cumsum(lengths[~held])]), labels[~held])
    scores = np.concatenate([first.score(rows[bounds[i]:bounds[i + 1]], np.array([0, lengths[i]])) for i in np.flatnonzero(held)])
    # few toxic texts say little about the threshold, which then stays near even odds
    usual, thresholds = best_threshold(scores, tested) * tested.sum() / (tested.sum() + LEAST_LABELLED), {}
    shift = np.log(THRESHOLD / (1 - THRESHOLD)) - usual
    for lang in sorted(set(langs) - {""}):
        own = langs[held] == lang
        if min(tested[own].sum(), (1 - tested[own]).sum()) >= LEAST_LABELLED:
            thresholds[lang] = float(1 / (1 + np.exp(-best_threshold(scores[own], tested[own]) - shift)))
    return ToxicityModel(train(known, rows, bounds, labels), float(shift), thresholds)
