"""From raw documents to a training mix, one stage after the other.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)`` and returns
the documents it keeps with all their columns; the last one returns the training
mix. ``docs`` is read from Parquet, and ``folder`` holds the other tables: ``labels`` and ``benchmark``.

A stage decides by texts and ids only, and tells rows apart by their place in the files. So whole
documents are neither copied nor shuffled to find what to drop, and those without an id or with a repeated one are treated
like any other. Null and empty texts are equal to one another: the first copy stage keeps one of them. They are never toxic and hold no
benchmark item; the mix takes no words from them, so they have no row there. An empty table gives an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesentry.llm.common import stored
from tablesentry.llm.curriculum import training_order, training_plan, word_count
from tablesentry.llm.decontamination import contaminated
from tablesentry.llm.exact_dedup import exact_duplicates
from tablesentry.llm.queries import TOXIC_LIMIT, cycled_schedules, halved_items, table
from tablesentry.llm.simhash import near_duplicates
from tablesentry.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the limit."""
    scored = fit_toxicity(docs, table(spark, folder, "labels")).scored(docs, "text", "toxicity score")
    return scored.where(F.col("toxicity score") < TOXIC_LIMIT).drop("toxicity score")


def keyed(docs: DataFrame) -> DataFrame:
    """``(key, doc)``: each row of ``docs`` as one column beside a unique key in the order of the ids (null last)."""
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    return docs.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *place).alias("key"), F.struct("*").alias("doc"))


def without(rows: DataFrame, drop: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose key is not in the only column of ``drop``."""
    gone = stored(drop.toDF("gone").select("gone.file", "gone.row"))
    same = (F.col("key.file") == F.col("file")) & (F.col("key.row") == F.col("row"))
    return rows.join(gone, same, "left_anti").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    rows = keyed(docs)
    return without(rows, exact_duplicates(rows.select("key", "doc.text"), "key").where("not kept").select("id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows = keyed(docs)
    return without(rows, near_duplicates(rows.select("key", "doc.text"), "key").where("id <> component_id").select("id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = keyed(docs)
    return without(rows, contaminated(rows.select("key", "doc.text"), halved_items(table(spark, folder, "benchmark")), "key").select("id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix in training order: one row per document and pass, with the words to take from it.

    Columns: ``doc_id, source, pass, position, words, text``.
    """
    rows = keyed(docs)
    # Documents without an id are dealt by their text, else all would stand in one place.
    place = F.coalesce("doc.doc_id", F.xxhash64("doc.text").cast(docs.schema["doc_id"].dataType)).alias("place")
    sizes = rows.select(F.col("key").alias("id"), "doc.source", word_count(F.col("doc.text")).alias("size"), place)
    plan = training_plan(sizes, cycled_schedules(docs), order_column="place")
    mix = training_order(plan, rows.select(F.col("key").alias("id"), "doc.text"))
    return mix.select("id.doc_id", "source", "pass", "position", "words", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
