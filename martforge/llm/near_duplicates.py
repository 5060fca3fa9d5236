"""Groups of documents whose word shingles overlap, found with MinHash sketches.

Each document's set of word shingles is reduced to a sketch by *fast similarity
sketching*: in every round each shingle is hashed to one place of the sketch and
leaves its hash there if that is the smallest so far; rounds go on until all
places are filled.  A place that rounds of random throws leave empty gets the
minimum over all shingles, so every place is filled after a bounded number of
rounds, and the share of equal places in two sketches keeps close to the
similarity of the sets.

Sketches are cut into bands.  Documents that agree on a whole band meet in a
bucket and are compared there on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.columns import unused_name
from martforge.llm.components import connected_components
from martforge.llm.word_arrays import distinct, find_words, mix, pieces, seeds, shingles
from martforge.sources.storage import freeze

#: 32 bands of 5 places: two sets with a similarity of 0.8 agree on no band once in 300,000 times.
BANDS, BAND_ROWS = 32, 5
#: Times that one member of each bucket is compared with all others before the rest are paired.
PIVOT_ROUNDS = 2

_U = np.uint64


def sketch_sets(values: np.ndarray, bounds: np.ndarray, places: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``places`` values per set.

    Set ``i`` is ``values[bounds[i]:bounds[i + 1]]``; an empty set's row stays at
    the largest value.
    """
    n_sets = len(bounds) - 1
    sketch = np.full((n_sets, places), np.iinfo(_U).max, _U)
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    live, row = values, owner * places
    for turn, seed in enumerate(seeds(places, family=3)):
        if not len(live):
            return sketch
        thrown = mix(live ^ seed)
        place = ((thrown >> _U(32)) * _U(places)) >> _U(32)
        np.minimum.at(sketch.reshape(-1), row + place.astype(np.int64),
                      (thrown & _U(0xFFFFFFFF)) | _U(turn << 32))
        open_sets = (sketch == np.iinfo(_U).max).any(axis=1)
        keep = open_sets[row // places]
        live, row = live[keep], row[keep]
    last = seeds(places, family=5)
    for i in np.unique(row // places):
        own = values[bounds[i]:bounds[i + 1]]
        for place in np.flatnonzero(sketch[i] == np.iinfo(_U).max):
            sketch[i, place] = (mix(own ^ last[place]).min() >> _U(32)) | _U((places + int(place)) << 32)
    return sketch


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each piece of a text column: first row, all distinct shingles, bounds of each text's own."""
    for first, raw, offsets in pieces(texts):
        runs, bounds = shingles(find_words(raw, offsets), width)
        sets = [distinct(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def shingle_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit identity of its shingle set, and its band hashes."""
    band_seeds = seeds(BANDS, family=13)
    place_factors = seeds(BAND_ROWS, family=17) | _U(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _sets(batch.column(1), width):
                n = len(bounds) - 1
                sums = [np.concatenate([np.zeros(1, _U), np.cumsum(mix(values ^ s))]) for s in seeds(2, family=19)]
                identity = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                parts = sketch_sets(values, bounds, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
                bands = mix((mix(parts) * place_factors).sum(axis=2, dtype=_U) ^ band_seeds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(bounds)), *map(pa.array, identity),
                     pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                              bands.reshape(-1).view(np.int64))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id as ``node`` and its distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))],
                    names=["node", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "node long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` of their union or more."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("both"))
            .where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared")))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of ``width``-word shingles.

    Two documents are linked when the intersection of their sets is at least
    ``percent`` % of the union.  Words are runs of anything but ASCII white space,
    with A-Z folded to lower case; a text of fewer than ``width`` words is one
    shingle.  Returns, for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id`` (the smallest doc_id that links lead to, itself
    included) and ``kept`` (true for that document).

    Texts without words, null ones included, are linked with nothing.  Rows that
    share a doc_id count as one document with several texts.  A row without doc_id
    has no component and is kept.  An empty table gives an empty result.

    Documents with equal sets are merged before any comparison.  In each bucket
    the document that meets most others is then compared with all; members that are
    linked by now, even through other buckets, need no comparison among
    themselves.  Only members still in different components after
    ``PIVOT_ROUNDS`` such rounds are paired, so a bucket with thousands of near
    copies costs a few comparisons per member, and no link is lost.
    """
    sketches = freeze(shingle_sketches(docs, width), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = freeze(filled.groupBy(*same).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                     .select(*same, F.col("first.doc_id").alias("node"), "first.bands"), "classes")
    placed = classes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    met = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = placed.join(met, "bucket")
    # what meets most others is near the middle of its group, and is compared with them first
    reach = buckets.groupBy("node").agg(F.sum("members").alias("reach"))
    buckets = freeze(buckets.drop("members").join(reach, "node"), "buckets")
    wanted = buckets.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    sets = freeze(_shingle_sets(texts, width), "shingle-sets")

    links = components = None
    for turn in range(PIVOT_ROUNDS + 1):
        if components is None:
            members = buckets.withColumn("component", F.col("node"))
        else:
            members = buckets.join(components, "node", "left").withColumn(
                "component", F.coalesce("component", "node"))
        pivots = members.groupBy("bucket").agg(F.max_by("node", F.struct("reach", "node")).alias("pivot"), F.min("component").alias("low"),
                                               F.max("component").alias("high")).where("low < high")
        if turn < PIVOT_ROUNDS:
            chosen = members.select("bucket", F.col("node").alias("pivot"), F.col("n").alias("pivot_n"),
                                    F.col("component").alias("pivot_component")).join(
                                        pivots.select("bucket", "pivot"), ["bucket", "pivot"])
            pairs = (members.join(chosen, "bucket").where("component <> pivot_component")
                     .select(F.col("pivot").alias("a"), F.col("node").alias("b"),
                             F.col("pivot_n").alias("n_a"), F.col("n").alias("n_b")))
            buckets = freeze(members.join(pivots.select("bucket", "pivot"), "bucket").where("node <> pivot").select(
                "node", "n", "reach", "bucket"), "buckets")
        else:
            open_nodes = members.join(pivots.select("bucket"), "bucket", "left_semi").select("node", "n", "component").distinct()
            pairs = _sharing_rare_shingles(freeze(open_nodes, "open-nodes"), sets, percent)
        pairs = (pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        found = freeze(_similar(pairs, sets, percent), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)

    # documents that repeat an id with several texts tie the classes of those texts together
    labelled = filled.select("doc_id", *same).join(classes.select(*same, "node"), same)
    ties = labelled.where("doc_id <> node").select("doc_id", "node")
    shared_ids = filled.select("doc_id", *same).distinct().groupBy("doc_id").count().where("count > 1")
    ties = ties.join(shared_ids, "doc_id", "left_semi")
    if not ties.isEmpty():
        components = connected_components(ties if links is None else links.select(
            F.col("a").alias("doc_id"), F.col("b").alias("node")).unionByName(ties))
    found = sketches.join(classes.select(*same, "node"), same, "left").withColumn(
        "node", F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id")))
    if components is not None:
        found = found.join(components, "node", "left")
    else:
        found = found.withColumn("component", F.col("node"))
    component = F.coalesce("component", "node")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different components that can be similar enough.

    All sets are put in one order, rarest shingles first.  Of two sets that share
    ``percent`` % of their union, each has the first common shingle among its rarest
    ones: all but ``percent`` % of its own, and one more.  From there on both have to
    be long enough to hold the whole overlap.  Documents that only share a widespread
    passage don't meet, nor do variants with too many words of their own.
    """
    own = nodes.join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    spread = own.groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    # shingles of one node only are rarer than all others and meet nothing
    ranked = own.join(spread, "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("common"))
    rare = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1 - (F.col("n").cast("int") - F.size("common"))
    first = freeze(nodes.join(ranked, "node").where(rare > 0).select(
        "node", "n", "component", F.size("common").alias("common"),
        F.posexplode(F.slice("common", F.lit(1), rare)).alias("place", "rare")).select(
            "node", "n", "component", (F.col("common") - F.col("place")).alias("rest"), "rare.shingle"), "rare-shingles")
    a, b = first.alias("a"), first.alias("b")
    both = F.col("a.n") + F.col("b.n")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.component") != F.col("b.component"))
                  & ((100 + percent) * F.least("a.rest", "b.rest") >= percent * both)).select(
                      F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Of rows that repeat a kept doc_id one stays, the one with the smallest text.
    Rows without doc_id stay.
    """
    kept = near_duplicate_groups(docs, width, percent).where("kept and doc_id is not null").select("doc_id")
    turn = unused_name(docs, "turn")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").withColumn(turn, first)
            .where(F.col(turn) == 1).select(*docs.columns).unionByName(docs.where("doc_id is null")))
