"""Documents that contain benchmark items, found through spaced seeds.

A spaced seed is a pattern of word positions to compare; the positions between
them are ignored.  Text and benchmark are hashed at every position with the same
patterns, so a passage in which single words were replaced still shares many
hashes with its original.  Where hashes meet, item and text are laid over each
other at that offset and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.joins import sized_broadcast
from martforge.sources.storage import freeze

#: Word positions that each seed compares.
SEEDS = ((0, 1, 3, 6, 8), (0, 2, 3, 7, 8))
SPAN = 9
#: A quoted part counts if so many of so many words in a row agree.
STRETCH, LEAST_EQUAL = 20, 16
#: Largest number of benchmark hashes that are broadcast (about 40 bytes each); more are shuffled.
BROADCAST_HASHES = 1_000_000
#: Largest number of documents whose ids are broadcast to find their texts; more are shuffled with all texts.
BROADCAST_DOCUMENTS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a text that starts or ends with anything else has an empty word there."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _hits(table: DataFrame, key: str, place: str) -> DataFrame:
    """One row for each seed at each position of ``words``: ``key``, ``place`` and the hash.

    The words are laid side by side with themselves, shifted by each offset that a
    seed compares, so that a row holds all words its hashes need.
    """
    coded = table.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("codes")).where(
        F.size("codes") >= SPAN)
    offsets = sorted({offset for seed in SEEDS for offset in seed})
    last = F.size("codes") - SPAN
    shifted = [F.slice("codes", offset + 1, last + 1).alias(f"word{offset}") for offset in offsets]
    rows = coded.select(key, F.inline(F.arrays_zip(F.sequence(F.lit(0), last).alias(place), *shifted)))
    hashes = [F.xxhash64(F.lit(number), *[F.col(f"word{offset}") for offset in seed])
              for number, seed in enumerate(SEEDS)]
    return rows.select(key, place, F.explode(F.array(*hashes)).alias("seed"))


def _whole_hits(table: DataFrame, key: str, place: str, lengths: list[int]) -> DataFrame:
    """Like :func:`_hits`, with hashes of all words in a row for each of the lengths."""
    def hashes(length: int) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size("codes") - length), lambda i: F.struct(
            i.alias(place), F.xxhash64(F.lit(-length), *[F.get("codes", i + k) for k in range(length)]).alias("seed")))
        return F.when(F.size("codes") >= length, runs).otherwise(F.array().cast(f"array<struct<{place}: int, seed: bigint>>"))

    coded = table.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    return coded.select(key, F.inline(F.flatten(F.array(*map(hashes, lengths)))))


def _quoted(offset: Column) -> Column:
    """Whether a stretch of the item agrees with the document's words at an offset."""
    def same(i: Column) -> Column:
        equal = F.when((i >= 0) & (i + offset >= 0), F.get("words", i + offset) == F.get("item", i))
        return F.coalesce(equal, F.lit(False)).cast("int")

    def step(state: Column, i: Column) -> Column:
        run = state["run"] + same(i) - same(i - STRETCH)
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.size("item") - 1), start, step)["best"] >= LEAST_EQUAL


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_overlap: float = 0.5) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Returns ``doc_id``, ``item_id``, ``item_words`` and ``overlap``: the share of the
    item's words that stand in the document in place, at the offsets where seeds
    met.  Words are lower-case runs of letters and digits, so case, punctuation
    and line breaks make no difference; replaced words only lower the overlap,
    and inserted or missing ones just add an offset.

    A pair counts if the overlap is ``least_overlap`` or more, or if the document quotes
    a part of the item: 16 of 20 words in a row.  Items of fewer than nine words have to
    stand in the document as a whole, word for word.  Null texts and ids match nothing; repeated rows give one pair with the
    best overlap.
    """
    texts = docs.select("doc_id", _words("text").alias("words")).where("doc_id is not null")
    bare = F.regexp_replace("text", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    items = benchmark.select("item_id", _words(bare).alias("words")).where("item_id is not null").distinct()
    item_hits, text_hits = _hits(items, "item_id", "item_place"), _hits(texts, "doc_id", "place")
    short = items.where((F.size("words") < SPAN) & (F.get("words", F.lit(0)) != ""))
    lengths = sorted(row[0] for row in short.select(F.size("words")).distinct().collect())
    if lengths:
        for length in lengths:
            item_hits = item_hits.unionByName(_whole_hits(short.where(F.size("words") == length), "item_id", "item_place", [length]))
        text_hits = text_hits.unionByName(_whole_hits(texts, "doc_id", "place", lengths))
    seeds = sized_broadcast(item_hits.distinct(), BROADCAST_HASHES)
    offsets = freeze(text_hits.join(seeds, "seed").groupBy("doc_id", "item_id").agg(
        F.collect_set(F.col("place") - F.col("item_place")).alias("offsets")), "offsets")
    met = texts.join(sized_broadcast(offsets.select("doc_id").distinct(), BROADCAST_DOCUMENTS), "doc_id", "left_semi")
    # the words of an item that equal the document's words at any of the offsets
    matched = F.size(F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda i: F.exists(
        "offsets", lambda offset: F.when(i + offset >= 0, F.get("words", i + offset)) == F.get("item", i))))
    found = (offsets.join(items.withColumnRenamed("words", "item"), "item_id").join(met, "doc_id")
             .select("doc_id", "item_id", F.size("item").cast("long").alias("item_words"),
                     (matched / F.size("item")).alias("overlap"), "offsets", "words", "item"))
    return (found.where((F.col("overlap") >= least_overlap) | F.exists("offsets", _quoted)).groupBy("doc_id", "item_id")
            .agg(F.max("item_words").alias("item_words"), F.max("overlap").alias("overlap")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least_overlap: float = 0.5) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without doc_id stay."""
    leaks = freeze(find_leaks(docs, benchmark, least_overlap).select("doc_id").distinct(), "leaks")
    return docs.join(sized_broadcast(leaks, BROADCAST_DOCUMENTS), "doc_id", "left_anti").select(*docs.columns)
