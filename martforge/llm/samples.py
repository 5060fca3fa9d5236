"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.joins import sized_broadcast
from martforge.sources.storage import freeze

#: Equal parts that hashes are cut into; a sample takes the first ones.
PARTS = 1 << 30


def sample_texts(labelled: DataFrame, per_label: int, others: Sequence[str] = ()) -> DataFrame:
    """``text`` and ``label`` of about ``per_label`` different texts of each label, or all if it has fewer.

    Texts are chosen by their hash alone, so the same table gives the same sample, and
    only the chosen texts are shuffled.  Rows without text or label are left out.  Columns
    named in ``others`` come along, with their smallest value among rows of the same text.
    """
    keyed = labelled.where("text is not null and label is not null").select(
        "text", "label", *others, F.xxhash64("text").alias("key"))
    parts = keyed.groupBy("label").agg((F.lit(float(PARTS) * per_label) / F.approx_count_distinct("key")).alias("parts"))
    return (keyed.join(sized_broadcast(freeze(parts, "sample-parts")), "label").where(F.pmod("key", F.lit(PARTS)) < F.col("parts"))
            .groupBy("label", "key").agg(F.first("text").alias("text"), *[F.min(c).alias(c) for c in others])
            .select("text", "label", *others))


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int = 8000, others: Sequence[str] = ()) -> DataFrame:
    """``text`` and ``label`` of about ``most`` different texts of ``docs`` that have a row in ``labels``.

    Both tables have ``doc_id``; columns of ``docs`` named in ``others`` come along.  Only hashes are joined with the labels; the texts of
    the chosen documents are read in a second pass.
    """
    keyed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("key")).join(labels, "doc_id")
    texts = freeze(keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("label").alias("label")), "labelled")
    parts = int(PARTS * most / max(1, texts.count()))
    # by other digits than sample_texts looks at, which can then choose among these texts
    chosen = texts.where(F.pmod(F.shiftright("key", 32), F.lit(PARTS)) < parts).select("doc_id", "label", "key")
    return (docs.join(sized_broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("key"))
            .select("text", "label", *others))
