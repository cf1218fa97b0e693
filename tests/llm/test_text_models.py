"""Classifiers on made-up labelled texts, main text of made-up pages, and the passage index against brute force."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tablesentry.llm import decontamination, toxicity
from tablesentry.llm.common import fold_of
from tablesentry.llm.html_text import default_field, leaf_blocks, main_texts
from tablesentry.llm.quality import fit_quality, pattern_counts, quality_scores
from tablesentry.llm.sample_layouts import labelled_page
from tablesentry.llm.toxicity import fit_toxicity


def _labelled(spark, bad):
    """Made-up documents of random syllables; ``bad`` spoils the words of every third one."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(20, 120))]
        rows.append((i, bad(rng, words) if i % 3 == 0 else " ".join(words), int(i % 3 == 0)))
    rows += [(900, None, None), (901, "", None), (901, "", None), (None, "bada", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("score", F.lit("clash"))


def _held_out_accuracy(scored, docs):
    held = docs.where("label is not null").where(fold_of(F.col("doc_id")) == 2).select("doc_id", "label")
    right = scored.join(held, "doc_id").select(F.avg(((F.col("value") >= 0.5) == (F.col("label") == 1)).cast("int")))
    return right.first()[0]


def test_toxicity_learns_inflected_words(spark):
    def spoil(rng, words):
        for _ in range(3):
            words[rng.randrange(len(words))] = "zwurg" + rng.choice(["a", "en", "ich", "on"])
        return " ".join(words)

    docs = _labelled(spark, spoil)
    model = fit_toxicity(docs, docs, label_column="label")
    scored = model.scored(docs.select("doc_id", "text"), "text", "value")
    assert scored.count() == docs.count()
    assert scored.where("value is null or value < 0 or value > 1").count() == 0
    assert _held_out_accuracy(scored, docs) > 0.95


def _grams(word):
    marked = f"^{word}$"
    return [marked[max(0, i - 4) : i + 1] for i in range(1, len(marked))]


def test_counting_ngrams_of_a_large_batch_takes_little_memory():
    # Made-up texts of 12 MB, with numbers for words so that most of them differ.
    texts = pa.array([" ".join(map(str, range(i, i + 8000))) for i in range(10**6, 10**6 + 190 * 8000, 8000)])
    batch = pa.RecordBatch.from_arrays([texts, pa.nulls(len(texts), pa.int32())], ["text", "toxic"])
    tracemalloc.start()
    try:
        ends = sum(pc.sum(pc.if_else(pc.ends_with(part["gram"], "$"), part["u"], 0)).as_py() for part in toxicity._count_grams(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ends == 190 * 8000
    assert peak < 220 << 20


def test_every_ngram_counts_in_toxicity(spark):
    # Made-up texts: "abx" is in no labelled one, so the weights of its contexts decide.
    docs = spark.createDataFrame([(1, "abc abc abd"), (2, "abc abe abf abg"), (3, "abx"), (4, None), (5, "abx  qq abc")], "id long, text string")
    ratios = toxicity.log_ratios(docs.select("id", "text"), spark.createDataFrame([(1, 1), (2, 0)], "id long, toxic int"))
    known = {r.gram: r.ratio for r in ratios.collect()}
    labelled = {g for w in "abc abd abe abf abg".split() for g in _grams(w)}
    assert set(known) == labelled | {g[:-1] + " " for g in labelled}
    # After "^ab" there were 2 kinds in 3 toxic words, and 4 kinds in 4 ordinary ones.
    assert known["^ab "] == pytest.approx(math.log((2 / 3) / (4 / 4)))
    table = toxicity.RatioTable(list(known), np.array(list(known.values())))
    words = ["abx", "abc", "", "é\U0001f600"]
    # The rule in plain Python: an n-gram's own ratio, else that of its context.
    wanted = [sum(known.get(g, known.get(g[:-1] + " ", 0.0)) for g in _grams(w)) for w in words]
    assert table.of_words(words) == pytest.approx(wanted)
    assert wanted[0] == pytest.approx(known["^a"] + known["^ab"] + known["^ab "])
    found = {r.id: r.found for r in toxicity.with_features(docs, "text", "found", ratios).collect()}
    assert found[3].whole == pytest.approx(wanted[0]) and found[3].passage == pytest.approx(wanted[0] / 6)
    assert found[4].whole == 0.0 and found[1].whole != found[2].whole


def test_ngram_counts_match_a_plain_count():
    texts = ["One two  two", None, "", " ONE\n", "ábc two\u2003x"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": [1, 0, 0, None, 0]})
    wanted = {}
    for text, column in zip(texts, (0, 1, 1, 2, 1), strict=True):
        for gram in (g for w in (text or "").lower().split() for g in _grams(w)):
            wanted.setdefault(gram, [0, 0, 0])[column] += 1
    found = pa.Table.from_batches(toxicity._count_grams(iter([batch]))).to_pylist()
    assert {r["gram"]: [r["t"], r["o"], r["u"]] for r in found} == wanted


def test_long_words_are_counted_whole():
    long = "ab" * 500 + "xyz"
    batch = pa.RecordBatch.from_pydict({"text": [f"{long} xyz", None, long], "toxic": [1, 0, None]})
    once = toxicity._count_grams(iter([batch]))
    totals = lambda parts: sorted(pa.Table.from_batches(parts).group_by("gram").aggregate([(c, "sum") for c in "tou"]).to_pylist(), key=str)
    whole = totals(once)
    counts = {r["gram"]: (r["t_sum"], r["u_sum"]) for r in whole}
    assert counts["^xyz$"] == (1, 0) and counts["bxyz$"] == (1, 1)


def test_quality_votes_of_neighbours(spark):
    docs = _labelled(spark, lambda rng, words: " ".join(w.upper() + "!!" for w in words))
    scored = quality_scores(docs, fit_quality(docs, docs, label_column="label")).withColumnsRenamed({"id": "doc_id", "score": "value"})
    assert scored.count() == docs.count()
    assert scored.where("value is null or value < 0 or value > 1").count() == 0
    assert _held_out_accuracy(scored, docs) > 0.95


def test_rarity_counts_all_documents(spark):
    # Made-up texts; only the first is labelled.
    texts = ["some text", "LOUD 99", "LOUD 99", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = fit_quality(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int")).rarity
    found = sum((pattern_counts(t, {}) > 0).astype(int) for t in texts)
    assert sorted(set(found)) == [0, 1, 2]
    assert rarity.tolist() == pytest.approx([math.log(5 / (1 + n)) + 1 for n in found])


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert fit_toxicity(docs, none).scored(docs, "text", "value").where("value < 0.3").count() == 2
    assert {r.score for r in quality_scores(docs, fit_quality(docs, none)).collect()} == {0.5}


def test_main_text_of_unseen_pages():
    field, rng = default_field(), random.Random(11)
    pages = [labelled_page(rng) for _ in range(100)]
    marks = [(a, b) for html, labels in pages for a, b in zip(labels, field.decode(leaf_blocks(html)), strict=True)]
    assert sum(a == b for a, b in marks) / len(marks) > 0.97


def test_main_text_rows(spark):
    # Made-up pages: unclosed tags, character references, scripts, no markup at all.
    page = (
        "<body><nav><a href=x>Home</a></nav><article><h1>A&amp;B title here</h1><p>First  line\n of text. <b>Bold<p>Second &eacute; one, as ever."
        "<script>var a = '<p>no</p>';</script></article><div class=comments><p>Nice post, thanks!</p></div><footer>&copy; me</footer>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (1, page)]
    found = main_texts(spark.createDataFrame(rows, "page long, html string"), default_field(), "page", "html").collect()
    assert sorted((r.id, r.text) for r in found if r.id < 4) == [
        (1, "A&B title here\nFirst line of text. Bold\nSecond é one, as ever."), (1, "A&B title here\nFirst line of text. Bold\nSecond é one, as ever."), (2, ""), (3, ""),
    ]
    assert len(found) == 5


def test_index_finds_what_brute_force_finds():
    rng = random.Random(1)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 300}"
    text = lambda n: " ".join(word() for _ in range(n))
    index = decontamination.ItemIndex([(i, text(rng.randint(1, 9)), text(rng.randint(0, 9))) for i in range(150)])
    for threshold in (0.3, 0.6, 0.9):
        for _ in range(40):
            query = sorted({index.terms[w] for w in text(25).split() if w in index.terms})
            scores = {}
            for t in query:
                for item, weight in zip(*index.postings[t], strict=True):
                    scores[item] = scores.get(item, 0) + weight
            wanted = {i for i, s in scores.items() if s >= threshold}
            assert {i for i, _ in index.search(query, threshold)} == wanted


def test_contaminated_documents(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    items = [(i, text(12), text(10)) for i in range(40)] + [(50, None, None), (51, "?", "")]
    docs = [(i, f"{text(i * 7)} {q.upper()}, {a}! {text(90)}") for i, q, a in items[:40:2]] + [(100 + i, f"{q} {text(60)}") for i, q, _ in items[:40]] + [(300, None), (301, "")]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash")),
        spark.createDataFrame(items, "item_id long, question string, answer string"),
        index_items=15,
    )
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(i, i) for i in range(0, 40, 2)]
