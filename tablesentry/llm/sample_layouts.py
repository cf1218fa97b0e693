"""Labelled pages for training the main-text model.

Pages are put together from common page parts, with made-up words. Each part says
whether its text belongs to the article. The lists name the tags and class names that
sites use for such parts; the model learns their weights, and those of the text itself.
"""

from __future__ import annotations

import random

MAIN_NAMES = ["article", "article-body", "content", "entry-content", "main-content", "page-content", "post", "post-body", "story", "text"]
ASIDE_NAMES = [
    "ad", "ads", "advert", "advertisement", "author-bio", "banner", "breadcrumb", "comments", "comment-list", "comment", "consent",
    "cookie-notice", "cookies", "disclaimer", "discussion", "footer", "footer-links", "header", "legal", "login", "masthead", "menu",
    "modal", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "recommended", "related", "replies",
    "main-menu", "main-nav", "nav", "page-footer", "page-header", "post-comments", "related-posts", "share-buttons", "site-footer", "site-header", "site-nav", "social-share",
    "search", "share", "sidebar", "signup", "social", "sponsored", "subscribe", "tags", "teaser", "toolbar", "topbar", "widget",
]
NEUTRAL_NAMES = ["box", "clearfix", "col", "container", "grid", "inner", "row", "section", "wrapper"]


def labelled_page(rng: random.Random) -> tuple[str, list[bool]]:
    """HTML of one page, and for each of its text blocks in order whether it is main text."""
    labels: list[bool] = []
    word = lambda: "".join(rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))

    def sentence(low: int, high: int) -> str:
        return words(low, high).capitalize() + rng.choice("....?!")

    def block(tag: str, text: str, main: bool) -> str:
        labels.append(main)
        return f"<{tag}>{text}</{tag}>"

    def links(main: bool = False) -> str:
        items = [block("li", f'<a href="/{word()}">{words(1, 4)}</a>', main) for _ in range(rng.randint(2, 8))]
        return f"<ul>{''.join(items)}</ul>"

    def prose(main: bool, low: int, high: int) -> str:
        out = []
        for _ in range(rng.randint(low, high)):
            text = " ".join(sentence(1, 25) for _ in range(rng.choice([1, 1, 2, 4, 8])))
            if rng.random() < 0.3:
                text += f" <a href='/{word()}'>{words(1, 3)}</a> {sentence(2, 9)}"
            if rng.random() < 0.2:
                text = text.rstrip(".?!")
            tag = rng.choice(["p"] * 8 + ["blockquote", "div", "div", "h2", "h3", "pre"])
            out.append(block(tag, text, main))
        if main and rng.random() < 0.2:
            out.append(f"<ul>{''.join(block('li', sentence(2, 15), True) for _ in range(rng.randint(2, 5)))}</ul>")
        if main and rng.random() < 0.15:
            cells = "".join(f"<tr>{block('td', words(1, 3), True)}{block('td', words(1, 3), True)}</tr>" for _ in range(2))
            out.append(f"<table>{cells}</table>")
        return "".join(out)

    def named(tag: str, name: str, body: str) -> str:
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{body}</{tag}>'

    def aside() -> str:
        kind = rng.randrange(7)
        if kind == 0:
            return f"<nav>{links()}</nav>"
        if kind == 1:
            return f"<aside>{block('h3', words(1, 3), False)}{rng.choice([links, lambda: prose(False, 1, 3)])()}</aside>"
        if kind == 2:
            return f"<form>{block('label', words(1, 3), False)}<input>{block('button', word(), False)}</form>"
        name = rng.choice(ASIDE_NAMES)
        if kind == 3:
            return named(rng.choice(["div", "section"]), name, links())
        if kind == 4:
            labels.append(False)
            return named("div", name, sentence(3, 25))
        return named(rng.choice(["div", "section"]), name, prose(False, 1, 4))

    def asides(most: int) -> str:
        return "".join(aside() for _ in range(rng.randint(0, most)))

    def page_end(tag: str) -> str:
        if rng.random() < 0.3:
            return ""
        labels.append(False)
        text = rng.choice(["&copy; ", "", "Copyright "]) + sentence(2, 15)
        return f"<{tag}>{text}</{tag}>"

    top = page_end("header") + asides(3)
    title = block("h1", words(2, 12).capitalize(), True) if rng.random() < 0.8 else ""
    # Adverts, comments and the like may stand between any two paragraphs.
    body = title + "".join(prose(True, 1, rng.choice([1, 1, 3, 8])) + (aside() if rng.random() < 0.6 else "") for _ in range(rng.randint(1, 4)))
    style = rng.randrange(4)
    if style == 0:
        body = f"<article>{body}</article>"
    elif style == 1:
        body = f"<main>{body}</main>"
    elif style == 2:
        body = named(rng.choice(["div", "section"]), rng.choice(MAIN_NAMES), body)
    else:
        body = f"<main><article>{named('div', rng.choice(MAIN_NAMES + NEUTRAL_NAMES), body)}</article></main>"
    if rng.random() < 0.4:
        body = named("div", rng.choice(NEUTRAL_NAMES), body)
    return f"<html><body>{top}{body}{asides(3)}{page_end('footer')}</body></html>", labels
