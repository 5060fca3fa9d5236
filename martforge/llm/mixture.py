"""Mix sources of documents to target weights.

Every document gets a hash-random key, so a source sorted by key is in random
order, the same on every run.  A source that should give a part of its words gives
its first documents in that order, up to the key at which the running total of
words reaches the target; one that should give more than it has is taken whole
first, as often as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.columns import unused_name
from martforge.sources.storage import freeze

WORD = r"[^\x20\x09-\x0D]+"
#: Keys are 63 bits; their first 16 bits cut each source into ranges of equal expected size.
KEY_BITS, RANGE_BITS = 63, 16


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source`` and
    ``weight``.  The sources share ``share`` times all words by weight, but none
    gives more than ``most`` times its own; what is above goes to the others by
    weight, until none is above.  Sources without weight give nothing.
    """
    table = freeze(sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
                   .select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"),
                           (most * F.col("source_size")).alias("limit")), "source-sizes")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        # at the level so far, sources at their limit stay there; the rest share what is left
        at_limit = F.col("limit") <= level * F.col("weight")
        now, fixed, weight = table.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0.0))).first()
        if now == full or not weight:
            break
        full, level = now, (share * total - fixed) / weight
    return table.select("source", "source_size", F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with the number of words that the mixture takes from each document.

    Adds ``size`` (words of the text; 0 if null), ``source_size``, ``target`` (see
    :func:`source_targets`) and ``taken``, in place of columns that had these names; an
    empty table stays empty.  A document is taken whole once or more
    times, not at all, or, where its source's target is reached, in part.  ``taken``
    is therefore at most ``size`` times ``most``, rounded up to whole texts, and adds
    up to the target of each source, rounded down.  A null source is a source of
    its own.  Rows that repeat a document exactly share a key; if the target is
    reached there, they share what is left equally.

    Only word counts are shuffled: sums for each source and range of keys, then
    the documents of the one range in which a source reaches its target.  The
    texts stay where they are and are compared with their source's last key.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    key = unused_name(docs, "mix_key")
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        key, F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - KEY_BITS))
    small = freeze(sized.select("source", "size", F.col(key).alias("key")), "sizes")
    ranges = (small.groupBy("source", F.shiftright("key", KEY_BITS - RANGE_BITS).alias("range"))
              .agg(F.sum("size").alias("words")))
    ranges = freeze(ranges, "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    # whole rounds over a source, and the words still missing after them
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = freeze(targets.withColumn("rounds", rounds).withColumn(
        "rest", F.floor("target") - F.col("rounds") * F.col("source_size")), "targets")

    def cut(table: DataFrame, by: str, words: str, missing: str) -> DataFrame:
        """The row of each source in which the running total passes the missing words, and what is left before it."""
        before = F.coalesce(F.sum(words).over(Window.partitionBy("source").orderBy(by)
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return (table.withColumn("left", F.col(missing) - before)
                .where((F.col("left") >= 0) & (F.col("left") < F.col(words))))

    wanted = targets.select(F.col("source").alias("of"), "rest")
    cut_range = cut(ranges.join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "range", "words", "rest")
    cut_range = cut_range.select(F.col("source").alias("of"), F.col("range"), F.col("left").alias("missing"))
    near = small.join(cut_range, F.col("source").eqNullSafe(F.col("of")) & (
        F.shiftright("key", KEY_BITS - RANGE_BITS) == F.col("range")))
    keys = near.groupBy("source", "key", "missing").agg(F.sum("size").alias("words"))
    last = cut(keys, "key", "words", "missing").select(
        F.col("source").alias("of"), F.col("key").alias("last_key"), F.col("left"), "words")
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.struct("source", "source_size", "target", "rounds", "last_key", "left", "words").alias("plan"))
    name = unused_name(sized, "plan")
    joined = sized.join(plan.withColumnRenamed("plan", name), F.col("source").eqNullSafe(F.col(f"{name}.source")))
    part = F.when(F.col(key) < F.col(f"{name}.last_key"), F.col("size")).when(
        F.col(key) == F.col(f"{name}.last_key"),
        F.floor(F.col("size") * F.col(f"{name}.left") / F.col(f"{name}.words"))).otherwise(0)
    return joined.select(*docs.columns, "size", f"{name}.source_size", f"{name}.target",
                         (F.col("size") * F.col(f"{name}.rounds") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixture itself: one row for each time that a document is taken.

    Adds ``copy``, from 1, in place of a column that had this name; all others stay as
    they are.  A text that is taken in part is cut after its last taken word, with single
    spaces between its words.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "copy")]
    packed = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    mixed = mix_sources(packed, weights, share, most).where("taken > 0")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rest = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})"), 1), 1, rest.cast("int")), " ")
    text = F.when(rest >= F.col("size"), F.col("text")).otherwise(cut)
    return mixed.withColumn("copy", F.explode(copies)).select(
        *[text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "copy"], "copy")
