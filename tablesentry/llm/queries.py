"""The document operators, each applied to the tables of one folder.

Every function takes ``(spark, folder)`` and reads whole Parquet tables there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesentry.llm.common import fold_of, stored
from tablesentry.llm.curriculum import training_plan, word_count
from tablesentry.llm.decontamination import contaminated
from tablesentry.llm.exact_dedup import exact_duplicates
from tablesentry.llm.html_text import default_field, main_texts
from tablesentry.llm.licenses import NOTICES, license_matches
from tablesentry.llm.manifest import folded, merkle_manifest, row_digest, siblings_digest
from tablesentry.llm.passages import without_repeats
from tablesentry.llm.quality import fit_quality, quality_scores
from tablesentry.llm.resampling import drawn, importance_weights
from tablesentry.llm.simhash import near_duplicates
from tablesentry.llm.toxicity import HELD_OUT, fit_toxicity
from tablesentry.llm.warc import new_folder, read_archive, write_archive

QUALITY_LIMIT, TOXIC_LIMIT = 0.7, 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, voted by the nearest labelled documents."""
    docs = table(spark, folder, "documents")
    scores = quality_scores(docs, fit_quality(docs, table(spark, folder, "labels")))
    held = (fold_of(F.col("id")) == HELD_OUT).alias("held_out")
    return scores.select(F.col("id").alias("doc_id"), held, "score", (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = fit_toxicity(docs, table(spark, folder, "labels")).scored(docs, "text", "score")
    held = (fold_of(F.col("doc_id")) == HELD_OUT).alias("held_out")
    return scores.select("doc_id", held, "score", (F.col("score") >= TOXIC_LIMIT).cast("int").alias("predicted"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), text.alias("fingerprint"), "component_id")


def radix_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_duplicates(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def cycled_schedules(sources: DataFrame) -> DataFrame:
    """``(source, weights)``: mean weights 3, 1, 2 in turn over the sorted sources, null last.

    The first kind fades over the training, the second stays level, the third grows.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3
    line = lambda *w: F.array(*map(F.lit, w))
    weights = F.when(turn == 0, line(4.5, 1.5)).when(turn == 1, line(1.0, 1.0)).otherwise(line(1.0, 3.0))
    return sources.select("source").distinct().select("source", weights.alias("weights"))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from every document, in training order."""
    docs = table(spark, folder, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    plan = training_plan(sizes, cycled_schedules(docs))
    first = F.try_element_at("passes", F.lit(1))["position"]
    rows = plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", first.alias("position"))
    return rows.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def halved_items(benchmark: DataFrame) -> DataFrame:
    """``(item_id, question, answer)`` from items of one text: the first half of its words, then the rest."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")
    half = F.ceil(F.size("words") / 2).cast("int")
    part = lambda start, size: F.concat_ws(" ", F.slice("words", start, size))
    return benchmark.select("item_id", words.alias("words")).select(
        "item_id", part(F.lit(1), half).alias("question"), part(half + 1, F.size("words")).alias("answer")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items; documents without any have no row."""
    found = contaminated(table(spark, folder, "documents"), halved_items(table(spark, folder, "benchmark")))
    return found.withColumnRenamed("id", "doc_id")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and describe what each record holds."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    index = write_archive(pages, new_folder(pages), "page_id", "url", "html", date="2026-12-31T00:00:00Z")
    return read_archive(index).select(
        F.expr("nullif(id, '')").cast(kind).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages").select(F.struct("page_id", "url").alias("key"), "html")
    texts = main_texts(pages, default_field(), "key", "html")
    return texts.select("id.page_id", "id.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry which licence notices; documents without any have no row."""
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    return license_matches(table(spark, folder, "documents"), notices).withColumnRenamed("id", "doc_id")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, tried out: of one in seven documents a changed copy is checked, which must fail."""
    docs = table(spark, folder, "documents")
    leaf = lambda n_chars: row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("grp"), leaf(F.col("n_chars")).alias("digest"),
        F.when(tampered, leaf(F.col("n_chars") + 1)).alias("tampered"),
    )
    proofs = merkle_manifest(stored(rows)).withColumn("folded_root", folded(F.coalesce("tampered", "digest"), F.col("path")))
    return proofs.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw 5% of the documents, favouring those that read like the benchmark's texts."""
    weights = importance_weights(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn(stored(weights)).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 words or more that earlier documents have."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
