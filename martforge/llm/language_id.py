"""Language identification with a string kernel.

Two texts are as similar as their sets of character n-grams of all lengths up to
three (the blended spectrum): the n-grams they share, divided by the geometric mean
of the sizes of both sets.  A sample of texts serves as landmarks.  Kernel ridge
regression on the landmarks (the Nyström method) learns one scorer for each language
against the rest, and one that is 1 for all of them.  The latter tells how familiar a text
is: it stays near 1 where languages are mixed, and falls with n-grams of none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.samples import sample_texts

#: Places that n-grams are hashed to.
HASH_BITS = 15
DIMENSIONS = 1 << HASH_BITS
LONGEST = 3
#: Most texts of each language that are learned from, and that serve as landmarks.
TEXTS_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 500, 60
#: Most landmarks of all languages together, each of which takes 128 kilobytes while learning.
MOST_LANDMARKS = 1200
RIDGE = 0.01
#: Parts that are held out in turn to find how familiar texts in known languages are at least.
HELD_OUT = 5
#: Texts of fewer characters have a least value of their own, since they say less about their language.
SHORT = 200
#: Texts may be this much less familiar than the least familiar one of the sample.
ALLOWANCE = 0.1
#: Texts that are scored in one matrix product.
BLOCK = 256
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """Marks for the places of all n-grams of a text's bytes.

    Letters are folded to lower case; runs of anything but letters count as one space.
    """
    raw = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    letters = (raw >= 128) | ((raw >= ord("a")) & (raw <= ord("z")))
    raw = np.where(letters, raw, np.uint32(ord(" ")))[letters | np.concatenate([[True], letters])[:-1]]
    present = np.zeros(DIMENSIONS, bool)
    codes = np.zeros(len(raw), np.uint32)
    for n in range(1, LONGEST + 1):
        codes = codes[:len(raw) - n + 1] * np.uint32(257) + raw[n - 1:] + np.uint32(1)
        present[(codes * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)] = True
    return present


def presence(texts: list[str]) -> np.ndarray:
    """One row for each text, with equal values at the places of its n-grams and a length of 1."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        present = ngrams(text)
        row[present] = 1 / np.sqrt(max(1, np.count_nonzero(present)))
    return rows


@dataclass
class LanguageModel:
    """Languages, and what each n-gram adds to the score of each language.

    The kernel is linear in the presence of n-grams, so the landmarks and their
    weights fold into one matrix.
    """

    languages: list[str]
    #: One column for each language, and one for all.
    weights: np.ndarray
    #: How familiar short and other texts in a known language are at least.
    least_familiar: tuple[float, float] = (0.0, 0.0)

    def predict(self, text: Column) -> Column:
        """Struct of ``lang``, ``score`` (0 to 1) and ``familiar`` (about 1 in known languages) for a text column.

        A text without any letter, and a null one, is ``und`` with 0 for both.
        """
        languages, weights = np.array([*self.languages, UNKNOWN], object), self.weights

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                best, scores, familiar = np.full(len(texts), len(languages) - 1), np.zeros(len(texts)), np.zeros(len(texts))
                known = np.flatnonzero(texts.notna()) if len(languages) > 1 else []
                for start in range(0, len(known), BLOCK):
                    rows = known[start:start + BLOCK]
                    found = presence([texts.iat[i] for i in rows]) @ weights
                    margins, familiar[rows] = found[:, :-1], found[:, -1]
                    best[rows] = margins.argmax(axis=1)
                    scores[rows] = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
                yield pd.DataFrame({"lang": languages[best], "score": scores, "familiar": familiar})

        lettered = F.when(text.rlike(r"\p{L}"), text)
        return F.pandas_udf(score, "lang string, score double, familiar double")(lettered)


def _sets(places: list[bytes]) -> np.ndarray:
    """One row for each packed set of n-grams, with equal values at their places and a length of 1."""
    rows = np.unpackbits(np.frombuffer(b"".join(places), np.uint8)).reshape(len(places), DIMENSIONS).astype(np.float32)
    return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True)))


def _regress(features: np.ndarray, labels: np.ndarray, count: int, landmarks: int) -> np.ndarray:
    """What each feature adds to the score of each of ``count`` languages, and of all."""
    # every language weighs the same, however many of its texts are in the sample
    share = 1 / np.maximum(1, np.bincount(labels, minlength=count))[labels][:, None]
    wanted = np.where((labels[:, None] == np.arange(count + 1)) | (np.arange(count + 1) == count), 1.0, -1.0)
    ridge = RIDGE * np.eye(features.shape[1]) / landmarks
    return np.linalg.solve(features.T @ (features * share) + ridge, features.T @ (wanted * share))


def _least_familiar(features: np.ndarray, labels: np.ndarray, short: np.ndarray, count: int, landmarks: int) -> tuple[float, float]:
    """How familiar short and other texts are at least when they were not learned from, less an allowance."""
    if len(labels) < HELD_OUT:
        return 0.0, 0.0
    turns, familiar = np.arange(len(labels)) % HELD_OUT, np.zeros(len(labels))
    for turn in range(HELD_OUT):
        held_out = turns == turn
        familiar[held_out] = features[held_out] @ _regress(features[~held_out], labels[~held_out], count, landmarks)[:, -1]
    least, other = familiar.min(), familiar[~short]
    return float(least) - ALLOWANCE, float(other.min() if len(other) else least) - ALLOWANCE


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``.

    Learns from at most 500 texts of each language, which are chosen by their hash; 60 of
    them are landmarks, or fewer if there are more than 20 languages.  Rows without text or
    language, and texts without a letter, teach nothing.  Without any text the model knows
    no language.

    The n-grams of a text come as four kilobytes of bits, and only the landmarks and one
    block of texts are unpacked at a time.
    """
    usable = labelled.where(F.col("text").rlike(r"\p{L}")).select("text", F.col("lang").alias("label"))
    sample = sample_texts(usable, TEXTS_PER_LANGUAGE)

    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: np.packbits(ngrams(text)).tobytes())

    rows = sample.select("label", F.length("text").alias("length"),
                         F.pandas_udf(places, "binary")("text").alias("places")).collect()
    if not rows:
        return LanguageModel([], np.zeros((DIMENSIONS, 1), np.float32))
    rows.sort(key=lambda row: (row["label"], bytes(row["places"])))
    languages = sorted({row["label"] for row in rows})
    labels = np.array([languages.index(row["label"]) for row in rows])
    short = np.array([row["length"] < SHORT for row in rows])

    each = max(1, min(LANDMARKS_PER_LANGUAGE, MOST_LANDMARKS // len(languages)))
    landmarks = _sets([rows[i]["places"] for n in range(len(languages)) for i in np.flatnonzero(labels == n)[:each]])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([_sets([row["places"] for row in rows[i:i + BLOCK]]) @ landmarks.T for i in range(0, len(rows), BLOCK)]) @ root
    learned = root @ _regress(features, labels, len(languages), len(landmarks))
    return LanguageModel(languages, landmarks.T @ learned.astype(np.float32),
                         _least_familiar(features, labels, short, len(languages), len(landmarks)))


def drop_unrecognised(docs: DataFrame, model: LanguageModel, least: float | None = None) -> DataFrame:
    """``docs`` without texts in no known language; null texts and texts without letters go too.

    Unless ``least`` is given, texts go that are clearly less familiar than any text of a
    known language that the model was tested with.
    """
    found = model.predict(F.col("text"))
    short, other = model.least_familiar if least is None else (least, least)
    return docs.where((found["lang"] != UNKNOWN) & (found["familiar"] >= F.when(F.length("text") < SHORT, short).otherwise(other)))
