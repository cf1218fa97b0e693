"""Text blocks and main text of small made-up pages."""

import itertools
import random

import pytest

from tablesentry.llm.html_text import default_field, features, leaf_blocks
from tablesentry.llm.sample_layouts import labelled_page


@pytest.mark.parametrize(
    "start",
    ["<head><title>T</title></head><body>", "<head><title>T</title><body>", "<head><meta charset=utf-8><style>p {}</style>", "<html><head><title>T</title><link rel=x>\n", "<head><noscript><link><body>"],
)
def test_an_open_head_ends_where_the_page_begins(start):
    assert [b[0] for b in leaf_blocks(f"{start}<p>One</p><p>Two</p>")] == ["One", "Two"]
    assert [b[0] for b in leaf_blocks(f"{start}<b>One</b> more<p>Two")] == ["One more", "Two"]


def test_text_ends_a_head():
    assert [b[0] for b in leaf_blocks("<head><title>T</title> One <p>Two")] == ["One", "Two"]


def test_formulas_stay_in_their_text():
    page = "<article><p>So <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></math> holds.</p></article>"
    assert [b[0] for b in leaf_blocks(page)] == ["So x=2 holds."]


@pytest.fixture(scope="module")
def field():
    return default_field()


LONG = "This is a long paragraph of the article that goes on and on, as they do. " * 3


@pytest.mark.parametrize("advert", ["Buy now!", "<p>Buy now!</p>", "<p>This is a whole sentence about soap.</p><p>And one more.</p>"])
def test_text_between_an_advert_and_comments_stays(field, advert):
    page = f"<article><h1>A title</h1><p>{LONG}</p><div class='advertisement'>{advert}</div><p>More text here, as you see.</p><section id='comments'><p>Nice.</p></section></article>"
    assert field.main_text(page).split("\n") == ["A title", LONG.strip(), "More text here, as you see."]


@pytest.mark.parametrize("name", ["share-price", "footer-note", "lead", "x1 ad-hoc"])
def test_class_names_count_as_a_whole(field, name):
    page = f"<nav><a>Home</a></nav><article><h1>A title</h1><p>{LONG}</p><p class='{name}'>The price rose by two percent.</p><p>The end of it.</p></article>"
    assert field.main_text(page).count("\n") == 3


def test_a_hidden_element_hides_all_it_holds():
    page = "<div hidden><p>one</p><p>two</p><div>three</div></div><p>four</p>"
    assert [b[0] for b in leaf_blocks(page)] == ["four"]


def test_decoding_finds_the_best_of_all_label_sequences(field):
    rng = random.Random(2)
    for _ in range(20):
        blocks = leaf_blocks(labelled_page(rng)[0])[:9]
        own = [sum(field.weights[field.names[f]] for f in features(b) if f in field.names) for b in blocks]
        score = lambda labels: sum(w for w, y in zip(own, labels) if y) + sum(field.steps[a, b] for a, b in itertools.pairwise(map(int, labels)))
        best = max(itertools.product([False, True], repeat=len(blocks)), key=score)
        assert score(field.decode(blocks)) == pytest.approx(score(best))
