"""People who are registered under several member numbers although their details are written differently.

A person may mistype their name and bring a new phone number, or give another birth date,
but hardly ever all at once.  So two registrations can only be of one person if they share
a phone number or a birth date, and a part of the name.  Only registrations that do are
compared, letter by letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that may differ between two spellings of a name (two swapped letters count twice).
MOST_EDITS = 2
#: A phone number in more registrations than this is an office's or a made-up one, and tells nothing about a person.
MOST_SHARING_PHONE = 20


def duplicate_links(registrations: DataFrame, most_edits: int = MOST_EDITS, most_sharing_phone: int = MOST_SHARING_PHONE) -> DataFrame:
    """Pairs of member numbers judged to be one person: ``mem_no``, and the smaller ``other_no``.

    ``registrations`` has ``mem_no``, ``name``, ``birth_date`` and ``phone``.  Two of them
    belong together if their names differ in at most ``most_edits`` letters and they have
    the phone number or the birth date in common.  Missing details have nothing in common;
    repeated rows change nothing.
    """
    people = registrations.select("mem_no", F.lower(F.trim("name")).alias("name"), "birth_date", "phone").where(
        "mem_no is not null and name is not null").distinct()
    common = people.groupBy("phone").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most_sharing_phone).select("phone")
    born = people.where("birth_date is not null").select("mem_no", "name", F.struct(F.lit("born"), F.col("birth_date").cast("string")).alias("shared"))
    called = people.where("phone is not null").join(common, "phone", "left_anti").select(
        "mem_no", "name", F.struct(F.lit("phone"), "phone").alias("shared"))
    # a mistyped letter leaves the first or the last part of a name as it is
    parts = F.array(F.struct(F.lit("first"), F.substring_index("name", " ", 1)), F.struct(F.lit("last"), F.substring_index("name", " ", -1)))
    keyed = born.union(called).withColumn("part", F.explode(parts)).select("mem_no", "name", F.struct("shared", "part").alias("key"))
    pairs = keyed.alias("a").join(keyed.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.mem_no") > F.col("b.mem_no")))
    alike = F.levenshtein("a.name", "b.name", most_edits) >= 0
    return pairs.where(alike).select(F.col("a.mem_no").alias("mem_no"), F.col("b.mem_no").alias("other_no")).distinct()
