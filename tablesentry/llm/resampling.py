"""Draw the documents that look most like a target text, with some luck (importance resampling).

Every run of one to three words is a feature and falls into one of a fixed number of
buckets. A bucket's gain says how much likelier it is in the target than among the
documents, and a document's weight is the sum of the gains of its features. That sum is
taken over bit planes: plane ``i`` of a document holds bit ``i`` of each bucket's
count, one bit per bucket, and gains have planes of the same kind for each sign. The
buckets set in both planes count ``2 ** (i + j)`` each, so whole-number AND and
popcount give the exact weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import map_batches, numbered

BUCKETS = 10_000
#: Words hold ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z, other bytes part words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def features(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of each run of one to three words.

    A bucket is the CRC-32 of the run modulo ``buckets``. The checksum of a longer
    run continues that of the run without its last word.
    """
    words = (text or b"").translate(_WORD_BYTES).split()
    sums = list(map(crc32, words))
    found = [sums]
    for n in (1, 2):
        sums = list(map(crc32, words[n:], map(crc32, [b" "] * max(len(words) - n, 0), sums)))
        found.append(sums)
    return len(words), np.array([s for part in found for s in part], dtype=np.int64) % buckets


def bucket_totals(texts: DataFrame, text_column: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py(), buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    parts = texts.select(F.col(text_column).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down; one is added to every count."""
    in_target, in_source = float(target.sum() + len(target)), float(source.sum() + len(source))
    odds = zip((target + 1.0).tolist(), (source + 1.0).tolist(), strict=True)
    return np.array([math.floor(1000 * math.log(t * in_source / (s * in_target))) for t, s in odds], dtype=np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """One row per bit of the values, lowest first: that bit of every value, packed into 64-bit words."""
    bits = np.arange(int(values.max(initial=0)).bit_length())[:, None]
    packed = np.packbits((values >> bits & 1).astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def sliced_product(counts: np.ndarray, gains: np.ndarray) -> int:
    """Sum of products of two sets of values, given as bit planes."""
    shared = np.bitwise_count(counts[:, None] & gains[None]).sum(axis=2, dtype=np.int64)
    return int((shared << np.add.outer(np.arange(len(counts)), np.arange(len(gains)))).sum())


def importance_weights(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", buckets: int = BUCKETS
) -> DataFrame:
    """``(id, n_words, n_features, weight)`` for every row of ``docs``; ``target`` has a column of the same name for its texts.

    Bucket counts cover all documents and the whole target. Null and empty texts have no
    features and weight 0; repeated rows each count and each get a row; with an empty target
    all features are as likely as one another there.
    """
    gains = bucket_gains(bucket_totals(target, text_column, buckets), bucket_totals(docs, text_column, buckets))
    more, less = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in batch.column(1):
            words, found = features(text.as_py(), buckets)
            counts = bit_planes(np.bincount(found, minlength=buckets))
            out.append((words, len(found), sliced_product(counts, more) - sliced_product(counts, less)))
        numbers = np.array(out, dtype=np.int64).T
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers)], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def drawn(weights: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Add ``score`` and ``rank``: a draw without replacement of ``percent`` of the documents with ``least_words`` words.

    The score is the weight plus Gumbel noise from a hash of seed and id, in thousandths; the
    highest scores are drawn, which equals drawing one after the other by weight.
    Ties go to the smaller id (null first). ``rank`` runs from 1 in that order
    and is null for all others.
    """
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    scored = weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance))))
    short = F.col("n_words") < least_words
    placed = numbered(scored.withColumn("short", short), [], [F.asc("short"), F.desc("score"), F.asc("id"), F.asc("n_features")], "rank")
    drawn_rows = placed.where("not short").count() * percent // 100
    return placed.withColumn("rank", F.when(F.col("rank") < drawn_rows, F.col("rank") + 1)).drop("short", "size")
