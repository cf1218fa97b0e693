"""Toxicity from two class-conditional Kneser-Ney models.

One model is fitted to toxic texts and one to ordinary ones. Both predict the
characters of a word from the ones before and back off to the same shared
continuation counts, gathered from all documents; so a rare expression that
neither class tells much about gets nearly the same chance from both, and an
inflected form profits from its stem. A text is compared passage by passage:
the difference of the two log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesentry.functions.joins import bounded_broadcast
from tablesentry.llm.common import fold_of, release_memory, releasing, stored

#: Characters per n-gram, words per passage, and the discount of the counts.
ORDER, PASSAGE, DISCOUNT = 5, 6, 0.75
#: Share of rows held out of training: those of this fold of four; another one calibrates.
HELD_OUT, CALIBRATION = 2, 3
#: Words cut into n-grams together, and bytes of texts split into words together; they bound what a task holds besides its batch.
SLICE, PART_BYTES = 25_000, 4 << 20
#: Last character of the entry for all n-grams that labelled texts don't have after a context; words hold no spaces.
OTHER = " "
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def _longer(codes: np.ndarray, chars: np.ndarray | np.uint64) -> np.ndarray:
    """64-bit codes of texts that go on with one more character; the empty text has code 0."""
    mixed = (codes ^ chars) * _FACTOR
    return mixed ^ (mixed >> _SHIFT)


class Grams:
    """All n-grams of some words: each character of a word (and its end) after up to ``ORDER`` - 1 characters before it."""

    def __init__(self, words: list[str]):
        self.text = "^" + "$^".join(words) + "$"
        chars = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        inside = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        context = np.zeros(len(chars), np.uint64)
        for back in range(ORDER - 1, 0, -1):
            before = np.zeros(len(chars), np.uint64)
            before[back:] = chars[:-back]
            before[inside < back] = 0
            context = _longer(context, before)
        self.last = np.flatnonzero(inside)
        self.first = self.last - np.minimum(inside[self.last], ORDER - 1)
        self.word = np.repeat(np.arange(len(words)), lengths - 1)
        self.codes = _longer(context, chars)[self.last]
        self.others = _longer(context[self.last], np.uint64(ord(OTHER)))


def _counted(words: list[str], counts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """All different n-grams of ``words``, and the sum of their words' columns of ``counts`` for each."""
    codes, sums, places, text, length = [], [], [], [], 0
    for i in range(0, len(words), SLICE):
        grams = Grams(words[i : i + SLICE])
        found, first, same = np.unique(grams.codes, return_index=True, return_inverse=True)
        codes.append(found)
        sums.append([np.bincount(same, weights=c[i : i + SLICE][grams.word]) for c in counts])
        places.append(length + np.stack([grams.first[first], grams.last[first] + 1]))
        text.append(grams.text)
        length += len(grams.text)
    if not words:
        return [], np.zeros((len(counts), 0), np.int64)
    _, first, same = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
    total = np.stack([np.bincount(same, weights=c) for c in np.concatenate(sums, axis=1)]).astype(np.int64)
    whole, (starts, ends) = "".join(text), np.concatenate(places, axis=1)[:, first].tolist()
    return [whole[a:b] for a, b in zip(starts, ends, strict=True)], total


def _parts(rows: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Stretches of rows of about ``PART_BYTES`` each."""
    step = max(len(rows) * PART_BYTES // max(rows.nbytes, PART_BYTES), 1)
    return (rows.slice(i, step) for i in range(0, max(len(rows), 1), step))


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of a batch of texts in lower case, which of them each word is, and where each text's words end."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    which, names = words.indices.to_numpy(), words.dictionary.to_pylist()
    real = np.ones(len(which), bool)
    if "" in names:  # what stands before and after white space at the ends of a text
        real = which != names.index("")
    ends = np.append(0, np.cumsum(real))[np.cumsum(pc.list_value_length(split).to_numpy())]
    return names, which[real], ends


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``(text, toxic)`` to partial counts per n-gram: toxic, ordinary, unlabelled."""
    for batch in (part for whole in batches for part in _parts(whole)):
        names, which, ends = split_words(batch.column(0))
        kind = np.array([{1: 0, 0: 1}.get(t, 2) for t in batch.column(1).to_pylist()], dtype=int)
        kind = np.repeat(kind, np.diff(ends, prepend=0))
        counts = np.stack([np.bincount(which[kind == k], minlength=len(names)) for k in range(3)])
        used = np.flatnonzero(counts.any(axis=0))
        keys, total = _counted([names[i] for i in used.tolist()], counts[:, used])
        for i in range(0, len(keys), 50_000):
            some = slice(i, i + 50_000)
            yield pa.RecordBatch.from_arrays([pa.array(keys[some], pa.string()), *(pa.array(c[some]) for c in total)], ["gram", "t", "o", "u"])


def log_ratios(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log of toxic over ordinary chance of every n-gram of the labelled texts.

    ``docs`` has ``(id, text)``; ``labels`` has ``(id, toxic)``, one row per id. An n-gram that no labelled
    text has gets its chance from the shared continuation counts in both classes, so only
    the backoff weights of its context differ. Their log ratio stands in a row of its own:
    the context with ``OTHER`` as its last character.
    """
    marked = docs.join(bounded_broadcast(labels, labels.count()), "id", "left").select("text", F.col("toxic").cast("int"))
    partial = marked.mapInArrow(releasing(_count_grams), "gram string, t bigint, o bigint, u bigint")
    grams = stored(partial.groupBy("gram").agg(F.sum("t").alias("t"), F.sum("o").alias("o"), F.sum("u").alias("u")))

    # Shared lower order: in how many contexts a character has followed the shorter context.
    split = grams.select(
        "*",
        F.expr("left(gram, length(gram) - 1)").alias("context"),
        F.expr("substring(gram, 2)").alias("short"),
        F.expr("substring(gram, 2, length(gram) - 2)").alias("short_context"),
    )
    short = split.groupBy("short", "short_context").agg(F.count("*").alias("n"))
    all_short = short.groupBy("short_context").agg(F.sum("n").alias("all"))
    backoff = short.join(all_short, "short_context").select("short", (F.col("n") / F.col("all")).alias("backoff"))
    contexts = split.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_all") for c in "to"), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in "to")
    )

    def weight(c: str) -> Column:
        return F.when(F.col(f"{c}_all") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_all")).otherwise(1.0)

    def chance(c: str) -> Column:
        own = F.when(F.col(f"{c}_all") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_all")).otherwise(0.0)
        return own + weight(c) * F.col("backoff")

    told = split.where("t + o > 0").join(contexts, "context").join(backoff, "short")
    seen = told.select("gram", F.ln(chance("t") / chance("o")).alias("ratio"))
    other = contexts.where("t_all + o_all > 0").select(F.concat("context", F.lit(OTHER)), F.ln(weight("t") / weight("o")))
    return stored(seen.union(other))


class RatioTable:
    """Log ratios by the code of their n-gram, in two sorted arrays of 8 bytes an entry each."""

    def __init__(self, grams: list[str], ratios: np.ndarray):
        codes = np.zeros(len(grams), np.uint64)
        for chars in np.array(grams, dtype=f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER).T.astype(np.uint64):
            codes = np.where(chars > 0, _longer(codes, chars), codes)
        order = np.argsort(codes)
        self.codes, self.ratios = codes[order], np.asarray(ratios, dtype=float)[order]

    def _find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each code, 0 where there is none, and whether there is one."""
        if not len(self.codes):
            return np.zeros(len(codes)), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.ratios[at], 0.0), known

    def of_words(self, words: list[str]) -> list[float]:
        """Log of toxic over ordinary chance of each word."""
        found: list[float] = []
        for i in range(0, len(words), SLICE):
            grams = Grams(words[i : i + SLICE])
            values, known = self._find(grams.codes)
            values[~known] = self._find(grams.others[~known])[0]
            found += np.bincount(grams.word, weights=values).tolist()
        return found


def passage_features(scores: np.ndarray) -> tuple[float, float]:
    """Largest passage mean and whole mean of the log ratios of a text's words."""
    if not len(scores):
        return 0.0, 0.0
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    span = min(PASSAGE, len(scores))
    return float((sums[span:] - sums[:-span]).max() / PASSAGE), float(sums[-1] / len(scores))


def _features(texts: pa.Array, table: RatioTable) -> pa.StructArray:
    """Passage features of a batch of texts."""
    names, which, ends = split_words(texts)
    scores = np.array(table.of_words(names))[which]
    found = np.array([passage_features(part) for part in np.split(scores, ends)[:-1]], dtype=float).reshape(-1, 2)
    return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["passage", "whole"])


def with_features(docs: DataFrame, text_column: str, column: str, ratios: DataFrame) -> DataFrame:
    """``docs`` with one more column, the ``passage`` and ``whole`` means of its text. Every task gets all log ratios."""
    table = ratios.toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(RatioTable(table["gram"].to_pylist(), table["ratio"].to_numpy()))

    @F.arrow_udf("passage double, whole double")
    def features(texts: pa.Array) -> pa.Array:
        found = pa.concat_arrays([_features(part, shared.value) for part in _parts(texts)])
        release_memory()
        return found

    return docs.withColumn(column, features(F.col(text_column)))


class ToxicityModel:
    """Fitted log ratios with a logistic curve from passage features to a score of 0 to 1."""

    def __init__(self, ratios: DataFrame, curve: np.ndarray):
        self.ratios, self.curve = ratios, curve

    def scored(self, docs: DataFrame, text_column: str, score_column: str) -> DataFrame:
        """``docs`` with one more column, the score of its text."""
        a, b, constant = map(float, self.curve)
        found = with_features(docs, text_column, score_column, self.ratios)
        height = a * F.col(score_column)["passage"] + b * F.col(score_column)["whole"] + constant
        return found.withColumn(score_column, 1 / (1 + F.exp(-F.greatest(F.least(height, F.lit(30.0)), F.lit(-30.0)))))


def fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and constant of a logistic curve, by Newton steps with a small ridge."""
    if not len(labels) or labels.min() == labels.max():
        return np.array([1.0, 0.0, -2.0])
    x, w = np.column_stack([features, np.ones(len(features))]), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * w
        w = w + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 0.1 * np.eye(3), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return w


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    labelled_rows: int = 60_000,
) -> ToxicityModel:
    """Fit the two models and their score.

    Labels come from the rows outside the held-out fold: all of two folds train the models, and
    a repeatable sample of at most ``labelled_rows`` rows of another one sets the three
    numbers of the score's curve. The shared continuation counts cover all documents.
    Rows with a null id or label are no labels; without labels of both classes every
    text scores low.
    """
    fold = fold_of(F.col(id_column))
    usable = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1) & (fold != HELD_OUT))
    chosen = usable.groupBy(F.col(id_column).alias("id"), fold.alias("fold")).agg(F.min(label_column).alias("toxic"))
    chosen = stored(chosen)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    training = chosen.where(f"fold <> {CALIBRATION}").drop("fold")
    if training.select("toxic").distinct().count() < 2:  # one class alone tells nothing about the other
        training = training.where("false")
    ratios = log_ratios(texts, training)

    sample = chosen.where(f"fold = {CALIBRATION}").orderBy(F.xxhash64("id")).limit(labelled_rows)
    held = texts.join(bounded_broadcast(sample, labelled_rows), "id").select("text", F.col("toxic").cast("int"))
    rows = with_features(held, "text", "found", ratios).select("found.passage", "found.whole", "toxic").toPandas().to_numpy(dtype=float)
    return ToxicityModel(ratios, fit_curve(rows[:, :2], rows[:, 2]))
