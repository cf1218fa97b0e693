"""Text quality by a vote of the nearest labelled documents.

Texts become latent-semantic vectors: counts of writing patterns (the shape of
each word with the shape of the one before, and whether it repeats it), weighted
by rarity in all documents and projected onto the main axes of a labelled sample. The sample's
vectors go to every task, which compares each document with all of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import fold_of

#: Pattern counts per text, axes kept, documents per block, and the fold that never trains.
TERMS, AXES, BLOCK, HELD_OUT = 1024, 48, 512, 2
_RUNS = [(re.compile(p), r) for p, r in ((r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*", "a"), (r"[^\W\d_]{2,}", "AA"), (r"\d+", "0"), (r"([^\w])\1+", r"\1\1"))]


def _shape(word: str) -> int:
    """Number of a word's shape: lower or mixed case, capitals, digits, and punctuation as it is."""
    lead = "A" if word[:1].isupper() else ""
    for pattern, short in _RUNS:
        word = pattern.sub(short, word)
    return zlib.crc32(f"{lead}{word[:8]}".encode())


def pattern_counts(text: str | None, shapes: dict[str, int]) -> np.ndarray:
    """Square roots of the shares of each writing pattern in a text; zeros if it is empty."""
    words = (text or "").split()
    if not words:
        return np.zeros(TERMS, np.float32)
    if len(shapes) > 300_000:
        shapes.clear()
    ids = np.empty(len(words) + 1, np.int64)
    ids[0] = 0
    for i, word in enumerate(words, 1):
        known = shapes.get(word)
        if known is None:
            known = shapes[word] = _shape(word)
        ids[i] = known
    again = np.fromiter(map(eq, words, ["", *words[:-1]]), bool, len(words))
    terms = (ids[1:] * 31 + ids[:-1] * 17 + again * 7919) % 1_000_003 % TERMS
    return np.sqrt(np.bincount(terms, minlength=TERMS) / len(words)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class QualityModel:
    """Rarity weights, main axes, and the vectors and labels of the sample."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, neighbours: int, rarity: np.ndarray):
        self.rarity = rarity
        weighted = _unit(counts * self.rarity)
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        self.axes = np.ascontiguousarray(axes[:, -AXES:], dtype=np.float32)
        self.vectors = _unit(weighted @ self.axes).astype(np.float32)
        self.labels, self.neighbours = labels.astype(np.float32), min(neighbours, len(labels))

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest vectors, weighted by cosine similarity."""
        if not self.neighbours:
            return np.full(len(counts), 0.5)
        near = _unit(_unit(counts * self.rarity) @ self.axes) @ self.vectors.T
        best = np.argpartition(near, -self.neighbours, axis=1)[:, -self.neighbours :]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6)
        return (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)


def pattern_rarity(texts: DataFrame) -> np.ndarray:
    """Weight of each writing pattern by the share of all rows of ``(text)`` that have it."""

    def found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[str, int] = {}
        total = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:TERMS] += pattern_counts(text.as_py(), shapes) > 0
            total[TERMS] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(TERMS + 1), pa.int32()), pa.array(total)], ["term", "n"])

    sums = texts.mapInArrow(found_in, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(TERMS + 1)
    for r in sums:
        found[r.term] = r.n
    return (np.log((1 + found[TERMS]) / (1 + found[:TERMS])) + 1).astype(np.float32)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    labelled_rows: int = 4000,
    neighbours: int = 15,
) -> QualityModel:
    """Fit the vectors to a repeatable sample of at most ``labelled_rows`` labelled documents.

    The sample leaves out the held-out fold and rows with a null id or label. With no
    labelled documents every text scores 0.5.
    """
    usable = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1) & (fold_of(F.col(id_column)) != HELD_OUT))
    chosen = usable.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "label").limit(labelled_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[str, int] = {}
        for batch in batches:
            rows = [pattern_counts(t.as_py(), shapes).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], ["id", "counts", "label"])

    marked = texts.join(F.broadcast(chosen), "id").select("id", "text", F.col("label").cast("int"))
    kind = marked.schema["id"].dataType.simpleString()
    found = marked.mapInArrow(counts, f"id {kind}, counts binary, label int").orderBy("id", "label").collect()
    matrix = np.frombuffer(b"".join(r.counts for r in found), np.float32).reshape(-1, TERMS)
    return QualityModel(matrix, np.array([r.label for r in found]), neighbours, pattern_rarity(texts.select("text")))


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row; the score is 0 to 1, higher for better texts.

    Null and empty texts have no patterns, so the vectors nearest to nothing vote; repeated
    rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[str, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                votes = shared.value.vote(np.stack([pattern_counts(t.as_py(), shapes) for t in block.column(1)]))
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(votes.astype(float))], ["id", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
