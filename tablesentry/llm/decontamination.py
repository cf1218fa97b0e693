"""Find benchmark items inside training documents.

The test items form a BM25 inverted index; every passage of every document is a
query against it. Block-max WAND skips whatever can't reach the threshold. For the
items that do, question and answer must both overlap with the passage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import releasing

#: BM25 constants, items per index block, words per shingle of the overlap check.
K1, B, BLOCK, SHINGLE = 1.2, 0.75, 4, 5
#: Raw words whose terms are remembered at once.
MEMORY = 300_000
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text without the punctuation around them."""
    bare = (_EDGES.sub("", word) for word in (text or "").lower().split())
    return [word for word in bare if word]


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(len(words) - SHINGLE + 1, min(len(words), 1)))}


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's shingles that the passage has; 1 if the part has no words."""
    wanted = _shingles(part)
    if not wanted:
        return 1.0
    size = min(SHINGLE, len(part))
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    return len(wanted & there) / len(wanted)


class ItemIndex:
    """Inverted index of test items, with weights as shares of an item's own full score.

    A passage that holds a whole item scores 1 for it, so one threshold suits long and
    short items alike.
    """

    def __init__(self, items: list[tuple[object, str | None, str | None]]):
        parts = [(key, words_of(q), words_of(a)) for key, q, a in items]
        # Items of like length share blocks, which keeps the block maxima tight.
        self.items = sorted((p for p in parts if p[1] or p[2]), key=lambda p: (len(p[1]) + len(p[2]), str(p[0])))
        bags = [Counter(q + a) for _, q, a in self.items]
        lengths = [sum(b.values()) for b in bags]
        self.span = max(lengths, default=1)
        usual = sum(lengths) / max(len(lengths), 1)
        found = Counter(t for b in bags for t in b)
        self.terms = {t: i for i, t in enumerate(found)}
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, (bag, length) in enumerate(zip(bags, lengths, strict=True)):
            weight = {
                t: math.log(1 + (len(bags) - found[t] + 0.5) / (found[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / usual))
                for t, n in bag.items()
            }
            whole = sum(weight.values())
            for t, w in weight.items():
                postings[self.terms[t]].append((item, w / whole))
        self.postings = [([i for i, _ in postings[t]], [w for _, w in postings[t]]) for t in range(len(found))]
        self.known: dict[str, int] = {}
        self.block_max = np.zeros((len(found), -(-len(self.items) // BLOCK)), np.float32)
        for t, (at, weights) in enumerate(self.postings):
            np.maximum.at(self.block_max[t], np.array(at) // BLOCK, np.array(weights, np.float32))

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All ``(item, score)`` that reach the threshold for a query of distinct terms."""
        lists = [[*self.postings[t], 0, t, float(self.block_max[t].max())] for t in terms]
        out = []
        while True:
            lists = sorted((x for x in lists if x[2] < len(x[0])), key=lambda x: x[0][x[2]])
            bound, pivot = 0.0, None
            for x in lists:
                bound += x[4]
                if bound >= threshold:
                    pivot = x[0][x[2]]
                    break
            if pivot is None:
                return out
            ahead = [x for x in lists if x[0][x[2]] <= pivot]
            block = pivot // BLOCK
            if sum(float(self.block_max[x[3], block]) for x in ahead) < threshold:
                # No item up to the block's end, or to where the next list starts, can reach it.
                later = [x[0][x[2]] for x in lists if x[0][x[2]] > pivot]
                pivot = min([(block + 1) * BLOCK, *later])
            elif lists[0][0][lists[0][2]] == pivot:
                score = sum(x[1][x[2]] for x in ahead)
                if score >= threshold:
                    out.append((pivot, score))
                pivot += 1
            for x in ahead:
                x[2] = bisect_left(x[0], pivot, x[2])

    def _terms_of(self, raw: list[str]) -> np.ndarray:
        """Term number of each raw word, -1 for words that no item has."""
        if len(self.known) > MEMORY:
            self.known.clear()
        known = self.known
        ids = list(map(known.get, raw))
        if None in ids:
            for i, term in enumerate(ids):
                if term is None:
                    word = raw[i]
                    if word not in known:
                        known[word] = self.terms.get(_EDGES.sub("", word), -1)
                    ids[i] = known[word]
        return np.array(ids, np.int64)

    def matches(self, text: str | None, threshold: float, least_overlap: float) -> Iterator[tuple[object, float, float, float]]:
        """``(item id, score, question overlap, answer overlap)`` of every item that a text contains.

        Passages are as long as two of the longest items and start one such length apart,
        so every stretch of that length lies within one of them.
        """
        raw = (text or "").lower().split()
        ids = self._terms_of(raw)
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return
        keys = np.unique(at // self.span * len(self.terms) + ids[at])
        stretch, term = keys // len(self.terms), keys % len(self.terms)
        first = np.flatnonzero(np.diff(stretch, prepend=-1))
        bound = np.zeros((len(raw) // self.span + 2, self.block_max.shape[1]), np.float32)
        bound[stretch[first]] = np.add.reduceat(self.block_max[term], first, axis=0)
        best: dict[int, tuple[float, float, float]] = {}
        for start in np.flatnonzero((bound[:-1] + bound[1:]).max(axis=1) >= threshold - 1e-4).tolist():
            query = sorted(set(term[slice(*np.searchsorted(stretch, (start, start + 2)))].tolist()))
            hits = self.search(query, threshold - 1e-9)
            passage = words_of(" ".join(raw[start * self.span : (start + 2) * self.span])) if hits else []
            for item, score in hits:
                _, question, answer = self.items[item]
                found = (score, overlap(question, passage), overlap(answer, passage))
                if min(found[1:]) >= least_overlap:
                    best[item] = max(best.get(item, found), found)
        for item, found in sorted(best.items()):
            yield self.items[item][0], *found


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.75,
    least_overlap: float = 0.5,
    index_items: int = 1000,
) -> DataFrame:
    """``(id, item_id, score, question_overlap, answer_overlap)`` for each test item in each document.

    ``items`` has ``(item_id, question, answer)``. One index holds about ``index_items``
    items; a larger benchmark is searched part by part, each with an index of its own, so
    what goes to the tasks stays bounded. Items without words match nothing; an item with
    only a question or only an answer needs just that. Null and empty texts match nothing,
    and repeated rows each get their matches.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select("item_id", "question", "answer").distinct()
    parts = max(1, -(-items.count() // index_items))
    kinds = rows.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    types = rows.limit(0).toArrow().schema.field("id").type, items.limit(0).toArrow().schema.field("item_id").type
    part_of = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts))

    def search(part: int) -> DataFrame:
        index = ItemIndex([tuple(r) for r in items.where(part_of == part).collect()])
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (key.as_py(), *match)
                    for key, text in zip(batch.column(0), batch.column(1), strict=True)
                    for match in shared.value.matches(text.as_py(), threshold, least_overlap)
                ]
                if found:
                    columns = list(zip(*found, strict=True))
                    arrays = [pa.array(c, t) for c, t in zip(columns, [*types, *[pa.float64()] * 3], strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, ["id", "item_id", "score", "question_overlap", "answer_overlap"])

        return rows.mapInArrow(releasing(find), schema)

    out = search(0)
    for part in range(1, parts):
        out = out.union(search(part))
    return out
