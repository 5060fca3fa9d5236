"""Spelling variants: words that differ from a much more frequent one by a single letter.

Two words one edit apart agree in everything but one short part.  So the vocabulary is
dealt out by what is left when each part is taken away, and only words with the same
remainder are compared.  A remainder leaves three or four letters open for words of
usual length, so no group can grow with the corpus for long.

The open parts of a group form a sorted list.  Each word is compared with the list by
dynamic programming on the three middle cells of every row.  Words with a common
beginning share the rows for it, and all words whose common beginning is already more
than one edit away are skipped together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.sources.storage import freeze

#: Fewest letters of a part, and most parts of a word.
PART, MOST_PARTS = 3, 8
#: Words of a list that are compared with it in one go.
BLOCK = 20_000
#: More than one edit.
FAR = 2

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def latin_words(text: Column) -> Column:
    """The runs of letters A-Z, a-z and U+00C0 to U+00FF in a text, with only A-Z in lower case."""
    def fold(word: Column) -> Column:
        # other capitals stay, so words that have any are folded letter by letter
        return F.when(word.rlike("[\u00C0-\u00DE]"), F.translate(word, UPPER, UPPER.lower())).otherwise(F.lower(word))

    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z\u00C0-\u00FF]+"), F.lit(0)), fold)


def one_edit_apart(words: list[str], bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words in the same list that are one edit apart.

    ``words`` holds sorted lists of different words end to end; ``bounds`` says where
    they start and end.  Of each pair the word that stands first comes first.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass") + bytes(4), np.uint32)
    starts = np.cumsum(lengths) - lengths

    def letter(rows: np.ndarray, place: int) -> np.ndarray:
        """A letter of each word, 0 behind its end."""
        inside = place < lengths[rows]
        return np.where(inside, letters[np.where(inside, starts[rows] + place, 0)], 0)

    # for each length of common beginnings: the first word with each
    everyone, begins = np.arange(len(words)), np.zeros(len(words), bool)
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    levels = [np.flatnonzero(begins)]
    for place in range(int(lengths.max(initial=0)) + 1):
        own = letter(everyone, place)
        begins[1:] |= own[1:] != own[:-1]
        levels.append(np.flatnonzero(begins))

    found = []
    for block in range(0, len(words), BLOCK):
        query = everyone[block:block + BLOCK]
        group = np.searchsorted(levels[0], query, "right") - 1
        # edits between the beginning so far and as many letters of the word, one fewer and one more
        fewer, equal, more = np.full(len(query), FAR), np.zeros(len(query), int), np.ones(len(query), int)
        for place, (here, after) in enumerate(zip(levels[:-1], levels[1:], strict=True)):
            first = np.searchsorted(after, np.append(here, len(words)))
            count = first[group + 1] - first[group]
            state = np.repeat(np.arange(len(query)), count)
            child = np.arange(len(state)) + np.repeat(first[group] - (np.cumsum(count) - count), count)
            later = np.append(after, len(words))[child + 1] - 1 > query[state]
            state, child = state[later], child[later]
            query, fewer, equal, more = query[state], fewer[state], equal[state], more[state]
            added = letter(after[child], place)

            ended = added == 0
            left = lengths[query] - place
            edits = np.select([left == -1, left == 0, left == 1], [fewer, equal, more], FAR)
            hit = ended & (edits == 1)
            found.append((query[hit], after[child[hit]]))

            down = np.minimum(fewer + (added != letter(query, place - 1)), equal + 1)
            across = np.minimum(np.minimum(equal + (added != letter(query, place)), more + 1), down + 1)
            up = np.minimum(more + (added != letter(query, place + 1)), across + 1)
            near = ~ended & (np.minimum(np.minimum(down, across), up) < FAR)
            query, group, fewer, equal, more = query[near], child[near], down[near], across[near], up[near]
    return np.concatenate([a for a, _ in found] or [everyone]), np.concatenate([b for _, b in found] or [everyone])


def _most_frequent(word: np.ndarray, near: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word's near words those with the largest ``n``, and how many it has; equals after the first count 0."""
    order = np.lexsort((-n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    counts = np.diff(first, append=len(word))
    best = n[near] == np.repeat(n[near[first]], counts)
    shown = np.zeros(len(word), np.int64)
    shown[first] = counts
    return word[best], near[best], shown[best]


def _neighbours(vocabulary: DataFrame, least_length: int) -> DataFrame:
    """``word``, the near words ``form`` of largest ``form_n`` in each group, and ``n_near``, of which the sum counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            bounds = members.offsets.to_numpy() - members.offsets[0].as_py()
            part, word, n, longer = members.flatten().flatten()
            parts, n, longer = part.to_pylist(), n.to_numpy(), longer.to_numpy()
            a, b = one_edit_apart(parts, bounds)
            # words that are both one letter longer meet without it too; a letter added behind a part belongs to the next part
            last = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
            behind = np.array([parts[j].startswith(parts[i]) for i, j in zip(a, b, strict=True)], bool)
            once = ((longer[a] == 0) | (longer[b] == 0)) & (last[a] | ~behind)
            a, b = a[once], b[once]
            own, near, count = _most_frequent(np.concatenate([a, b]), np.concatenate([b, a]), n)
            yield pa.RecordBatch.from_arrays([word.take(pa.array(own)), word.take(pa.array(near)), pa.array(n[near]), pa.array(count)],
                                             names=["word", "form", "form_n", "n_near"])

    length = F.length("word")
    # each word stands beside words of its own length and, with one letter more, beside shorter ones
    sized = vocabulary.select("word", "n", F.explode(F.when(length > least_length, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0)))).alias("longer")).withColumn("length", length - F.col("longer"))
    size = F.greatest(F.lit(PART), F.ceil(F.col("length") / MOST_PARTS)).cast("int")
    cut = (sized.withColumn("size", size).withColumn("last", F.floor((F.col("length") - 1) / F.col("size")).cast("int"))
           .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("last"))))
           .withColumn("start", F.col("part") * F.col("size"))
           .withColumn("open", F.least("size", F.col("length") - F.col("start")) + F.col("longer")))
    rest = F.concat(F.substring("word", F.lit(1), F.col("start")), F.substring("word", F.col("start") + F.col("open") + 1, length))
    members = F.array_sort(F.collect_list(F.struct(
        F.substring("word", F.col("start") + 1, F.col("open")).alias("text"), "word", "n", "longer")))
    groups = (cut.groupBy("length", "part", F.xxhash64(rest).alias("rest"), F.hash(rest).alias("more_rest"))
              .agg(members.alias("members"), F.first(F.col("part") == F.col("last")).alias("last"))
              .where((F.size("members") > 1)).select("members", "last"))
    return groups.mapInArrow(run, "word string, form string, form_n long, n_near long")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the spellings of the words in the column ``word``.

    Words of fewer than ``least_length`` letters or ``least_count`` occurrences are left
    out.  Two words are near if one inserted, deleted or replaced letter makes them equal.

    Returns one row per word: ``word``; ``form``, its most frequent near word (of equally
    frequent ones the first by code points) if that occurs at least ``times`` as often,
    else null; ``root``, where the forms lead in the end, or the word itself; ``n``, its
    occurrences; ``n_near``, how many near words it has; and ``form_n``, those of the form.

    Null and short words give no row, so an empty table gives an empty result.  ``times``
    has to be at least 2, so that forms never lead in a circle.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    vocabulary = freeze(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    near = _neighbours(vocabulary, least_length).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    known = freeze(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "near-words")

    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # every pass doubles the steps taken, and each step leads to a far more frequent word
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(ahead, "root", "left_semi").take(1):
            break
        roots = freeze(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
