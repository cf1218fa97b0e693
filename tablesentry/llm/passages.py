"""Remove passages that an earlier document has too.

A window is a stretch of ``WINDOW`` words. Its minimiser is the least hash among its runs of
``SEED`` words, so equal windows share it wherever they stand. Consecutive windows with one minimiser travel as one packed
string to the minimiser's bucket, which costs far less than single windows. The pieces of a bucket are sorted by document,
so the first piece to hold a window belongs to the first document that has it; windows are compared word for word.

Most minimisers occur in one document only. A bit map of fixed size, filled with those that occur in more, keeps
nearly all pieces of the others at home; a bit that is set by chance costs a journey, no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesentry.functions.joins import bounded_broadcast
from tablesentry.llm.common import join_common, map_batches, stored

WINDOW, SEED = 50, 8
#: Different pieces that one bucket may get; those of fuller buckets are cut into single windows.
BUCKET_PIECES = 10_000
#: Bytes of packed strings that a task gathers to drop copies before it sends them.
GATHERED_BYTES = 64 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def runs(words: list[bytes], window: int = WINDOW, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of every run of windows that share one."""
    seed = min(seed, window)
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    sums = np.fromiter(map(crc32, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - seed + 1, np.uint64)
    for k in range(seed):
        hashes = (hashes ^ sums[k : k + len(hashes)]) * _MIX
        hashes ^= hashes >> np.uint64(31)
    least, width, span = hashes, 1, window - seed + 1
    while width < span:  # least[i] covers ``width`` hashes from i on
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return starts, np.diff(np.append(starts, len(least))), least[starts].view(np.int64)


def windows(packed: bytes, window: int = WINDOW) -> list[bytes]:
    """Every stretch of ``window`` words of a string of words parted by spaces."""
    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(packed)]
    return [packed[a:b] for a, b in zip(starts, ends[window - 1 :], strict=False)]


def _repeated_minimisers(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Bit map of ``2 ** bits`` places, with the minimisers that more than one document has."""

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [np.unique(runs((t.as_py() or b"").split(), window)[2]) for t in batch.column(1)]
        ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ids)], ["key", "id"])

    keys = map_batches(docs.select("id", "text"), found, "key bigint, id bigint").groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"))
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    parts = keys.where("a < b").groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits")
    )
    whole = np.zeros(max(1 << bits >> 15, 1) * 4096, np.uint8)
    for row in parts.toLocalIterator():
        whole[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return whole


_PIECE = pa.schema([("id", pa.int64()), ("mark", pa.int64()), ("start", pa.int64()), ("key", pa.int64()), ("packed", pa.binary())])
_PIECES = "id bigint, mark bigint, start bigint, key bigint, packed binary"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _pieces(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """The runs of all documents, packed, whose minimiser another document may have too."""
    wanted = docs.sparkSession.sparkContext.broadcast(_repeated_minimisers(docs, window, bits))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc, mark, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = (text or b"").split()
            starts, lengths, keys = runs(words, window)
            place = keys & ((1 << bits) - 1)
            for i in np.flatnonzero(wanted.value[place >> 3] >> (place & 7) & 1).tolist():
                start = int(starts[i])
                out.append((doc, mark, start, int(keys[i]), b" ".join(words[start : start + int(lengths[i]) + window - 1])))
        return _batch(out, _PIECE)

    return stored(map_batches(docs.select("id", "mark", "text"), cut, _PIECES))


def _with_full_buckets_cut(pieces: DataFrame, window: int, most: int) -> DataFrame:
    """``pieces``, with those of buckets of over ``most`` different ones cut into single windows, each with a bucket of its own."""
    sizes = pieces.select("key", F.xxhash64("packed").alias("sum")).distinct().groupBy("key").count()
    full = stored(sizes.where(F.col("count") > most).select("key"))
    full = bounded_broadcast(full, full.count())

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc, mark, start, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            out += [(doc, mark, start + i, None, w) for i, w in enumerate(windows(packed, window))]
        return _batch(out, _PIECE)

    single = map_batches(pieces.join(full, "key", "left_semi").select("id", "mark", "start", "packed"), cut, _PIECES)
    return pieces.join(full, "key", "left_anti").unionByName(single.withColumn("key", F.xxhash64("packed")))


def _first_documents(pieces: DataFrame, window: int) -> DataFrame:
    """``(piece, spans)``: for every different piece, the first document that has its windows, as ``(first, last, id)`` each."""

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop copies within a task, so that a common piece goes to its bucket once per task."""
        schema = pa.schema([_PIECE.field("key"), _PIECE.field("packed"), _PIECE.field("id")])
        least: dict[tuple[int, bytes], int] = {}
        size = 0
        for batch in batches:
            for key, packed, doc in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before = least.get((key, packed))
                if before is None:
                    size += len(packed)
                if before is None or doc < before:
                    least[key, packed] = doc
            if size > GATHERED_BYTES:
                yield _batch([(*k, doc) for k, doc in least.items()], schema)
                least.clear()
                size = 0
        yield _batch([(*k, doc) for k, doc in least.items()], schema)

    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("id", pa.int64())])
    told = pa.schema([("piece", pa.binary()), ("spans", pa.list_(span))])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by bucket and, within it, by document."""
        bucket, first, done = None, {}, set()
        for batch in batches:
            out = []
            for key, packed, doc, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != bucket:
                    bucket, first, done = key, {}, set()
                if piece in done:
                    continue
                done.add(piece)
                ids = np.array([first.setdefault(w, doc) for w in windows(packed, window)])
                starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
                ends = np.append(starts[1:], len(ids)) - 1
                out.append((piece, [dict(first=a, last=b, id=i) for a, b, i in zip(starts.tolist(), ends.tolist(), ids[starts].tolist(), strict=True)]))
            yield _batch(out, told)

    sent = pieces.select("key", "packed", "id").mapInArrow(once, "key bigint, packed binary, id bigint")
    sent = sent.withColumn("piece", _digest("packed")).repartition("key").sortWithinPartitions("key", "id")
    return stored(sent.mapInArrow(resolve, "piece binary, spans array<struct<first: bigint, last: bigint, id: bigint>>"))


def _digest(column: str) -> Column:
    return F.unhex(F.md5(column))


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, map_bits: int = 28, bucket_pieces: int = BUCKET_PIECES
) -> DataFrame:
    """``(id, n_words, n_removed, text)`` for every row of ``docs``, without the words that repeat an earlier document.

    A word goes if it lies in a window of ``window`` words that also starts in a document with a smaller id. Ids are whole
    numbers; a null id counts as larger than all. Windows are judged on the input, and repeats within one document
    stay. Words are what ASCII white space parts; the kept ones are joined by one space. Null, empty and shorter texts lose
    nothing; rows with equal ids never repeat one another. ``map_bits`` sets the size of the bit map, ``2 ** map_bits`` bits: about
    ten per repeated minimiser spare most journeys.
    """
    last = F.lit(2**63 - 1)
    text = F.col(text_column).cast("binary")
    rows = docs.select(F.coalesce(F.col(id_column).cast("bigint"), last).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    pieces = _with_full_buckets_cut(_pieces(rows, window, map_bits), window, bucket_pieces)
    pieces = stored(pieces.select("id", "mark", "start", "key", "packed", _digest("packed").alias("piece")))
    met = join_common(pieces.select(F.col("id").alias("doc"), "mark", "start", "piece"), _first_documents(pieces, window), "piece")
    earlier = F.filter("spans", lambda s: s["id"] < F.col("doc"))
    covered = F.transform(earlier, lambda s: F.struct((F.col("start") + s["first"]).alias("a"), (F.col("start") + s["last"] + window).alias("b")))
    spans = met.select("doc", "mark", covered.alias("gone")).where("size(gone) > 0")
    spans = stored(spans.groupBy(F.col("doc").alias("id"), "mark").agg(F.flatten(F.collect_list("gone")).alias("gone")))

    kept = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc, whole, gone in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = (whole or b"").split()
            left = words
            if gone:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [s["a"] for s in gone], 1)
                np.add.at(edges, [s["b"] for s in gone], -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            out.append((doc, len(words), len(words) - len(left), b" ".join(left).decode()))
        return _batch(out, kept)

    found = map_batches(rows.join(spans, ["id", "mark"], "left").select("id", "text", "gone"), keep, "id bigint, n_words bigint, n_removed bigint, text string")
    return found.withColumn("id", F.nullif("id", last))
