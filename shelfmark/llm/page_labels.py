"""Labelled example pages that the main-text extractor learns from.

Pages are composed from lists of the layouts that sites commonly use, with
made-up sentences.  Every text block of a page is labelled: 1 for the article, 0 for
everything around it.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

#: Containers of an article, as opening tags.
ARTICLES = (
    "<article>", '<article class="post">', "<main>", '<main><article>', '<div class="content">', '<div id="content">',
    '<div class="article-body">', '<div class="post-content">', '<div class="entry-content">', '<section class="story">',
    '<div id="main">', '<div role="main">', '<div itemprop="articleBody">', "<div>", '<table><tr><td>', "",
)
#: Containers of other parts: opening tag and the kind of text they hold.
AROUND = (
    ("<nav>", "links"), ('<div class="menu">', "links"), ('<ul id="navigation">', "links"), ('<div class="breadcrumb">', "links"),
    ("<header>", "title"), ('<div id="header">', "title"), ('<div class="site-header">', "links"), ("<footer>", "legal"),
    ('<div class="footer">', "legal"), ('<div id="footer">', "links"), ("<aside>", "text"), ('<div class="sidebar">', "text"),
    ('<div id="sidebar">', "links"), ('<div class="widget">', "links"), ('<div class="related">', "links"),
    ('<div class="ad">', "text"), ('<div class="advert">', "text"), ('<div class="sponsored">', "text"), ('<div id="banner-ad">', "text"),
    ('<div class="cookie-notice">', "text"), ('<div id="cookie-banner">', "text"), ('<div class="notice">', "text"),
    ('<div class="consent popup">', "text"), ('<div role="alert">', "text"), ('<div class="newsletter">', "text"), ("<form>", "form"),
    ('<form class="search">', "form"), ('<div class="comments">', "comment"), ('<section id="comments">', "comment"),
    ('<ul class="comment-list">', "comment"), ('<div class="comment">', "comment"), ('<div class="share">', "links"),
    ('<div class="social">', "links"), ('<div class="pagination">', "links"), ('<div class="tags">', "links"),
)
SYLLABLES = "an the re on er in ti es or st ar al le ou de la en un que ge be ch io ra so mi na to".split()


@dataclass
class LabelledPage:
    html: str
    labels: list[int]


def _sentence(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice(("", ".", ".", ".", "."))


def _article(rng: random.Random) -> list[str]:
    blocks = [f"<h1>{_sentence(rng, 2, 9)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 4, 8, 16))):
        text = " ".join(_sentence(rng, 1, 16) for _ in range(rng.choice((1, 1, 2, 4, 7))))
        kind = rng.random()
        if kind < 0.7:
            inner = f"{text} <a href='/x'>{_sentence(rng, 1, 3)}</a>" if rng.random() < 0.15 else text
            blocks.append(f"<p>{inner}</p>" if rng.random() < 0.7 else f"<p><b>{inner}<br>")
        elif kind < 0.8:
            blocks.append(f"<h2>{_sentence(rng, 1, 6)}</h2>")
        elif kind < 0.9:
            blocks.append(f"<ul><li>{text}</li></ul>")
        else:
            blocks.append(rng.choice(("<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>")).format(text))
    return blocks


def _around(rng: random.Random, kind: str) -> list[str]:
    if kind == "links":
        tag = rng.choice(("li", "div", "p"))
        return [f'<{tag}><a href="/x">{_sentence(rng, 1, 4)}</a></{tag}>' for _ in range(rng.randint(1, 8))]
    if kind == "form":
        return [f"<p><label>{_sentence(rng, 1, 4)}</label><input name=q></p>", f"<div><button>{_sentence(rng, 1, 2)}</button></div>"]
    if kind == "title":
        return [f"<{t}>{_sentence(rng, 1, 5)}</{t}>" for t in rng.sample(("h1", "div", "p"), 2)]
    if kind == "legal":
        return [f"<p>&copy; {rng.randint(1999, 2030)} {_sentence(rng, 1, 6)} &middot; {_sentence(rng, 1, 4)}</p>"]
    long = 25 if kind == "comment" else 14
    return [f"<p>{' '.join(_sentence(rng, 2, long) for _ in range(rng.randint(1, 3)))}</p>" for _ in range(rng.randint(1, 4))]


def _closed(opening: str, blocks: list[str]) -> str:
    names = [part.split()[0].strip("<>") for part in opening.split("<")[1:]]
    return opening + "".join(blocks) + "".join(f"</{name}>" for name in reversed(names))


def example_pages(count: int, seed: int = 1) -> list[LabelledPage]:
    """``count`` pages, the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        parts = [(_closed(o, b), [0] * len(b)) for o, kind in rng.sample(AROUND, rng.randint(1, 7)) for b in [_around(rng, kind)]]
        before = rng.randint(0, len(parts))
        body, opening = _article(rng), rng.choice(ARTICLES)
        labels = [1] * len(body)
        if opening and rng.random() < 0.3:  # something else inside the article's container
            inner, kind = rng.choice(AROUND)
            extra, at = _around(rng, kind), rng.randint(0, len(body))
            body[at:at] = [_closed(inner, extra)]
            labels[at:at] = [0] * len(extra)
        parts.insert(before, (_closed(opening, body), labels))
        pages.append(LabelledPage("<html><head><title>x</title></head><body>" + "".join(p[0] for p in parts) + "</body></html>",
                                  [y for p in parts for y in p[1]]))
    return pages
