"""Jobs over a folder of corpus tables: each reads its tables, applies one
operator to all their rows and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm import decontamination, language_id, licenses, mixture, near_duplicates, passages, quality_votes, toxicity, url_rules
from martforge.llm.samples import sample_labelled
from martforge.sources.tables import table_path


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on sets of two-word shingles."""
    return near_duplicates.near_duplicate_groups(read_corpus_table(spark, root, "documents"), width=2)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the share of each item found."""
    return decontamination.find_leaks(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark"))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources of ``docs`` in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, (3, 1, 2))), place % 3).alias("weight"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture of all sources takes from each document.

    The mixture has half as many words again as the corpus, and repeats no source
    more than twice.
    """
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixture.mix_sources(docs, cyclic_weights(docs)).drop("text")


#: Verdict, host and start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return url_rules.judge_urls(read_corpus_table(spark, root, "pages"), URL_RULES)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them.

    The rest is held out: its labels can be compared with the scores.
    """
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where("label is not null")
    labelled = sample_labelled(docs.where(~held_out), labels)
    score = quality_votes.fit_quality(labelled).score(F.col("text"))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences and licence phrases in every document."""
    found = licenses.scan_licenses(read_corpus_table(spark, root, "documents"))
    starts, phrase_labels = F.col("phrases.start"), F.col("phrases.label")
    joined = [F.array_join(F.array_sort(F.array_distinct(names)), ",")
              for names in (phrase_labels, F.concat(phrase_labels, F.col("licenses.label")))]
    covered = F.array_max("licenses.covered")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined[0].alias("base_labels"), joined[1].alias("labels"),
                        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(covered, F.lit(0.0))).alias("score"),
                        "licenses")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the known languages of two thirds of them."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.repeated_passages(read_corpus_table(spark, root, "documents")).drop("node")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them.

    ``toxic`` compares the score with the threshold of the document's language.
    """
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_corpus_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")).where("label is not null")
    model = toxicity.fit_toxicity(sample_labelled(docs.where(~held_out), labels, others=["lang"]))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"),
                        model.threshold(F.col("lang")).alias("threshold"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")).withColumn("toxic", F.col("score") >= F.col("threshold"))
            .select("doc_id", "held_out", "score", "predicted", "threshold", "toxic"))
