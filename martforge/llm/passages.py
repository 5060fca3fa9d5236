"""Passages that stand in more than one document.

Every text is seen as a row of word shingles.  Passages that match have a run of
shingles in common, and the smallest hash of each run is a key of the text, so two
documents with a common passage have a common key in it.  They are then compared
shingle by shingle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.columns import unused_name
from martforge.llm.word_arrays import find_words, mix, pieces, power_tables, run_hashes, shingles
from martforge.sources.storage import freeze

#: Shingles of this many words.
WIDTH = 5
#: Fewest words of a passage; the hashes of shorter ones would be too alike.
LEAST_WORDS = 2 * WIDTH
#: Times that one document of each key is compared with those of the key that match none yet.
PIVOT_ROUNDS = 2
#: Words that one text may have more or fewer than the other before their shingles are out of step.
SLACK = 4
#: Shingles that one missing, changed or added word costs a text.
GAPS = (WIDTH - 1, WIDTH)
#: Places of one text that are hashed in one go.
PLACES_AT_ONCE = 1000

_U = np.uint64
#: Hashes keep their first 36 bits and get the place in the text as the others, so that ties go to the first place.
_PLACE = _U((1 << 28) - 1)


def shared_run(least: int) -> int:
    """Shingles in a row that two matching passages of ``least`` shingles have in common at least.

    One shingle in nine may differ, and a changed word inside a passage costs ``WIDTH - 1``
    shingles or more, so the equal ones fall into few runs.
    """
    differing = least // 9
    return -(-(least - differing) // (differing // (WIDTH - 1) + 1))


def passage_keys(values: np.ndarray, least: int, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the texts with ``least`` shingles or more, and their places in ``values``.

    ``bounds`` has the range of each text, if there are several.  A key is the hash of a
    third of a shared run.  Of all thirds that start in one run the smallest hash is taken,
    so texts with a common run have a common key in it.
    """
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    sizes = np.diff(bounds)
    if not (sizes >= least).any():
        return np.zeros(0, _U), np.zeros(0, np.int64)
    run = shared_run(least)
    part = max(1, run // 3)
    starts = np.arange(len(values) - part + 1)
    hashes = run_hashes(values, starts, starts + part)
    low, span = (hashes & ~_PLACE) | starts.astype(_U), 1
    while span < run - part + 1:
        step = min(span, run - part + 1 - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    # runs that reach into the next text are none
    ends = np.repeat(np.where(sizes >= least, bounds[1:], 0), sizes)[:len(low)]
    low = low[np.arange(len(low)) + run <= ends]
    places = (low[np.concatenate([[True], low[1:] != low[:-1]])] & _PLACE).astype(np.int64)
    return hashes[places], places


def common_passages(text: np.ndarray, other: np.ndarray, places: np.ndarray, other_places: np.ndarray,
                    least: int) -> list[tuple[int, int, int]]:
    """Start, end and start in ``other`` of the passages that two texts share around given places.

    Two passages of ``least`` shingles match if 8 of 9 shingles stand in both, in
    order: then the shingles of both are at least 80 % of those of either.
    """
    found, covered, tried = [], np.zeros(len(text), bool), set()
    for place, shift in sorted(zip(places.tolist(), (other_places - places).tolist(), strict=True)):
        if covered[place] or shift in tried:
            continue
        tried.add(shift)
        same = np.zeros(len(text), bool)
        for extra in range(shift - SLACK, shift + SLACK + 1):
            a, b = max(0, -extra), min(len(text), len(other) - extra)
            if a < b:
                same[a:b] |= text[a:b] == other[a + extra:b + extra]
        total = np.concatenate([[0], np.cumsum(same)])
        close = 9 * (total[least:] - total[:-least]) >= 8 * least
        edges = np.flatnonzero(np.diff(np.concatenate([[0], close.view(np.int8), [0]])))
        for a, b in zip(edges[::2], edges[1::2] + least - 1, strict=True):
            inside = np.flatnonzero(same[a:b]) + a
            a, b = int(inside[0]), int(inside[-1]) + 1
            if not covered[a:b].all():
                found.append((a, b, a + shift))
                covered[a:b] = True
    return found


def _nodes(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("node"), F.col("text").cast("string").alias("text"))


def _keys(docs: DataFrame, least: int) -> DataFrame:
    """``key``, ``node`` and ``place`` for the passages of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for first, raw, offsets in pieces(batch.column(1)):
                values, bounds = shingles(find_words(raw, offsets), WIDTH)
                keys, places = passage_keys(values, least, bounds)
                rows = np.searchsorted(bounds, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(nodes[first + rows]),
                     pa.array((places - bounds[rows]).astype(np.int32))], names=["key", "node", "place"])

    return _nodes(docs).mapInArrow(run, "key long, node long, place int")


def _shingled(texts: DataFrame) -> DataFrame:
    """``node`` and the shingles of its text, as 16-bit hashes.

    Whole texts travel to every comparison, so they are kept small.  What is compared or
    hashed are always many shingles in a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in pieces(batch.column(1)):
                values, bounds = shingles(find_words(raw, offsets), WIDTH)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), (values >> _U(48)).astype(np.uint16).view(np.int16))],
                    names=["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles array<smallint>")


def _compare(pairs: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """``node``, ``start``, ``end``, ``other``, ``other_start`` and the ``places`` that each passage settles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            node, other, places, other_places, text, other_text = batch.columns
            for i in range(len(batch)):
                own = places[i].values.to_numpy()
                for start, end, there in common_passages(
                        text[i].values.to_numpy(), other_text[i].values.to_numpy(), own,
                        other_places[i].values.to_numpy(), least):
                    rows.append((node[i].as_py(), start, end, other[i].as_py(), there,
                                 np.unique(own[(own >= start) & (own < end)])))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*rows, strict=True)],
                    names=["node", "start", "end", "other", "other_start", "places"])

    grouped = pairs.groupBy("node", "other").agg(F.collect_list(F.struct("place", "other_place")).alias("met")).select(
        "node", "other", F.col("met.place").alias("places"), F.col("met.other_place").alias("other_places"))
    joined = grouped.join(texts, "node").join(texts.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")), "other")
    return joined.select("node", "other", "places", "other_places", "shingles", "other_shingles").mapInArrow(
        run, "node long, start long, end long, other long, other_start long, places array<int>")


def changed_runs(values: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of runs that two texts have in common if one changed word parts ``length`` equal shingles.

    The gap is left out of the hash, so texts that differ only there have the same one.  The run
    is a little shorter than ``length``, which leaves it room to end at either side of the gap:
    gaps a few shingles apart are then enough to meet a changed word at any place.
    """
    step = gap_step(length)
    length -= step - 1
    power, inverse = power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    # where the changed word is one of the first, the run starts behind it
    own = _around(starts, len(values), 0, WIDTH)
    own = own[own + length <= len(values)]
    hashes, places = [run_hashes(values, own, own + length)], [own]
    before = np.arange(step, length, step)
    for gap in GAPS:
        own = starts[starts + length + gap <= len(values)][:, None]
        cut = own + before[None, :]
        left = (sums[cut] - sums[own]) * inverse[own]
        right = (sums[own + length + gap] - sums[cut + gap]) * inverse[own + gap]
        hashes.append(mix(left + right + before.astype(_U)).ravel())
        places.append(np.repeat(own[:, 0], len(before)))
    return np.concatenate(hashes), np.concatenate(places)


def gap_step(length: int) -> int:
    """Shingles from one gap to the next in runs that leave out a changed word."""
    return max(1, length // 6)


def _runs(members: DataFrame, texts: DataFrame, hashes: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``content``, ``node`` and ``start`` that ``hashes`` finds for the shingles and the places of each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, places, text = batch.columns
            for i in range(len(batch)):
                values, own = text[i].values.to_numpy().view(np.uint16).astype(_U), places[i].values.to_numpy().astype(np.int64)
                for first in range(0, len(own), PLACES_AT_ONCE):
                    content, starts = hashes(values, own[first:first + PLACES_AT_ONCE])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(content.view(np.int64)), pa.array(np.full(len(starts), node[i].as_py())),
                         pa.array(starts.astype(np.int32))], names=["content", "node", "start"])

    return members.groupBy("node").agg(F.sort_array(F.collect_set("place")).alias("places")).join(texts, "node").select(
        "node", "places", "shingles").mapInArrow(run, "content long, node long, start int")


def _around(places: np.ndarray, size: int, before: int, after: int) -> np.ndarray:
    """All positions from ``before`` ahead of a place to ``after`` behind it."""
    near = np.zeros(size + 1, np.int64)
    np.add.at(near, np.maximum(places - before, 0), 1)
    np.add.at(near, np.minimum(places + after + 1, size), -1)
    return np.flatnonzero(np.cumsum(near)[:size])


def _equal_passages(passages: DataFrame, least: int) -> DataFrame:
    """Passages that another node has word for word."""
    first = passages.groupBy("content").agg(F.min(F.struct("node", "start")).alias("first"), F.max("node").alias("last")).where(
        "first.node < last").select("content", F.col("first.node").alias("other"), F.col("first.start").alias("other_start"))
    equal = passages.join(first, "content").where("node > other").withColumn("shift", F.col("other_start") - F.col("start"))
    # passages that start one word after the other are one long passage
    in_text = Window.partitionBy("node", "other", "shift").orderBy("start")
    return (equal.withColumn("run", F.col("start") - F.row_number().over(in_text)).groupBy("node", "other", "shift", "run")
            .agg(F.min("start").cast("long").alias("start"), (F.max("start") + least).cast("long").alias("end"))
            .select("node", "start", "end", "other", (F.col("start") + F.col("shift")).alias("other_start")))


def _changed_pairs(members: DataFrame, passages: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Places of nodes that have the same passage but for one changed word.

    Passages with equal words stand for each other, so one of them is enough.  It can only
    match another if most of its shingles, taken by twos, stand in other nodes too.
    """
    def every(values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = _around(places, len(values), least - 1, least - 1)
        return run_hashes(values, near, np.minimum(near + 2, len(values))), near

    differing = least // 9
    words = freeze(_runs(members, texts, every).distinct(), "passage-shingles")
    alone = words.groupBy("content").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low = high").select(
        "content", F.lit(1).alias("alone"))
    ahead = Window.partitionBy("node").orderBy("start").rangeBetween(0, least - 2)
    likely = words.join(alone, "content", "left").withColumn("lone", F.count("alone").over(ahead)).where(
        F.col("lone") <= differing + differing // (WIDTH - 1))
    distinct = passages.groupBy("content").agg(F.min(F.struct("node", "start")).alias("first")).select("first.*")
    chosen = distinct.join(likely, ["node", "start"], "left_semi").withColumnRenamed("start", "place")

    # of the equal runs that the changes leave, two neighbours are this long together
    length = -(-(least - differing) // (differing // (WIDTH - 1) // 2 + 1))
    runs = _runs(chosen, texts, lambda values, places: changed_runs(
        values, _around(places, len(values), 0, gap_step(length) - 1), length))
    first = F.min(F.struct("node", "start")).over(Window.partitionBy("content"))
    return (runs.withColumn("first", first).where("node > first.node")
            .groupBy("node", F.col("first.node").alias("other"), (F.col("first.start") - F.col("start")).alias("shift"))
            .agg(F.min("start").alias("place")).select("node", "other", "place", (F.col("place") + F.col("shift")).alias("other_place")))


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of ``least_words`` words or more that another document has too.

    Returns ``doc_id``, ``start`` and ``end`` (words from 0, the end not included),
    ``other_id`` and ``other_start``: a document that keeps the passage, and where it
    stands there.  Of the documents that share a passage one is no row's ``doc_id``, so
    the passage stays if every row's is cut.  Words are runs of anything but ASCII white
    space; A-Z are folded to lower case.  Passages count as the same if at least 80 % of
    their five-word shingles are shared.

    ``least_words`` below 10 is an error: the hashes of such short passages would be too alike.
    Null, empty and short texts have no passages.  Rows that repeat a document exactly
    count as one document.  An empty table gives an empty result.

    All documents with the same key are compared with the first of them, and those that
    don't match it with the first of the rest.  Where some are left then, the passages of
    all documents with that key are grouped by their hashes, once whole and once without
    one changed word.  So no passage of the usual 50 words that two documents share is
    missed, and none needs a comparison of all its documents with each other.
    """
    if least_words < LEAST_WORDS:
        raise ValueError(f"passages have {LEAST_WORDS} words or more")
    least = least_words - WIDTH + 1
    keys = _keys(docs, least)
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    rest = met = freeze(keys.join(shared.select("key"), "key"), "passage-keys")
    texts = freeze(_shingled(_nodes(docs).join(rest.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])),
                   "passage-texts")
    found = None
    for _ in range(PIVOT_ROUNDS):
        first = rest.groupBy("key").agg(F.min(F.struct("node", "place")).alias("first")).select(
            "key", F.col("first.node").alias("other"), F.col("first.place").alias("other_place"))
        later = freeze(rest.join(first, "key").where("node > other"), "passage-pairs")
        matches = freeze(_compare(later.select("node", "other", "place", "other_place"), texts, least), "passages")
        found = matches if found is None else found.unionByName(matches)
        settled = matches.select("node", F.explode("places").alias("place")).distinct()
        rest = later.select("key", "node", "place").join(settled, ["node", "place"], "left_anti")
    members = freeze(met.join(rest.select("key").distinct(), "key", "left_semi").select("node", "place").distinct(), "passage-rest")

    def whole(values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = _around(places, len(values) - least + 1, least - 1, 0)
        return run_hashes(values, starts, starts + least), starts

    equal = freeze(_runs(members, texts, whole).distinct(), "whole-passages")
    pairs = freeze(_changed_pairs(members, equal, texts, least), "changed-pairs")
    found = freeze(found.unionByName(_compare(pairs, texts, least)).drop("places").unionByName(
        _equal_passages(equal, least)).distinct(), "all-passages")

    ids = docs.select(F.xxhash64("doc_id", "text").alias("node"), "doc_id").join(
        found.select("node").union(found.select("other")).distinct(), "node", "left_semi").distinct()
    return (found.join(ids, "node").join(ids.select(F.col("node").alias("other"), F.col("doc_id").alias("other_id")), "other")
            .select("doc_id", "start", (F.col("end") + WIDTH - 1).alias("end"), "other_id", "other_start", "node"))


def drop_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but one.

    A passage is cut from its first word to its last (see :func:`repeated_passages`).
    Documents of which no word is left go; texts without repeated passages, null ones
    included, stay as they are.
    """
    cuts = repeated_passages(docs, least_words).groupBy("node").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            yield pd.Series([cut_words(text, [(s["start"], s["end"]) for s in own])
                             for text, own in zip(texts, spans, strict=True)], dtype=object)

    node, of = unused_name(docs, "node"), unused_name(docs, "cuts")
    marked = docs.withColumn(node, F.xxhash64("doc_id", "text")).join(
        cuts.withColumnsRenamed({"node": node, "cuts": of}), node, "left")
    whole = marked.where(F.col(of).isNull()).select(*docs.columns)
    rest = marked.where(F.col(of).isNotNull()).withColumn("text", F.pandas_udf(cut, "string")("text", of))
    return whole.unionByName(rest.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in the given spans, which are sorted and may overlap."""
    words = [match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    kept, place = [], 0
    for start, end in spans:
        kept.append(text[place:max(place, words[start][0])])
        place = max(place, words[end - 1][1])
    return "".join(kept) + text[place:]
