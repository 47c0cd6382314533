"""Labelled pages that the page-text model learns from.

Made-up pages in the layouts that sites use, with nonsense words: what matters is where a block
stands and how it is built.  Elements of the main text carry the attribute ``data-main``, which the
model uses as the label and never as a feature.  Pages of one's own, marked in the same way, can be
used instead of or beside these.
"""

from __future__ import annotations

import random

MAIN_WRAPPERS = [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ("<section>", "</section>"),
    *((f'<div class="{name}">', "</div>") for name in (
        "content", "post", "entry-content", "article-body", "story", "post-body main-text", "page-content"
    )),
    ('<div id="content">', "</div>"), ('<div id="main">', "</div>"), ("<div>", "</div>"),
]
# Containers around text that is not part of the article; links in them are as common as prose.
OTHER_CONTAINERS = {
    "nav": ["<nav>{}</nav>", '<div class="menu">{}</div>', '<ul class="navbar">{}</ul>', '<div class="breadcrumb">{}</div>', '<div id="nav">{}</div>'],
    "header": ["<header>{}</header>", '<div class="site-header">{}</div>', '<div id="header">{}</div>'],
    "footer": ["<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="footer">{}</div>', '<div class="copyright">{}</div>'],
    "aside": ["<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div class="related">{}</div>', '<div class="widget">{}</div>'],
    "notice": [
        '<div class="ad">{}</div>', '<div class="ads banner">{}</div>', '<div class="advert">{}</div>', '<div class="cookie-notice">{}</div>',
        '<div class="notice">{}</div>', '<div id="cookie-banner">{}</div>', '<div class="promo sponsored">{}</div>', '<div class="newsletter popup">{}</div>',
        '<div class="share social">{}</div>', '<div class="alert">{}</div>', '<div class="consent">{}</div>', '<div class="advertisement">{}</div>',
    ],
    "form": ["<form>{}</form>", '<form class="search"><label>{}</label><button>{}</button></form>', '<form class="login"><p>{}</p></form>'],
    "comments": [
        '<section class="comments">{}</section>', '<div id="comments">{}</div>', '<ol class="comment-list"><li class="comment">{}</li></ol>',
        '<div class="comment"><p>{}</p></div>', '<div class="reader-comments replies">{}</div>',
    ],
}
SYLLABLES = "an be cor da el fi gan ho in ka lor mi no ost per qua ri sen tu vel wo zan".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize()


def _other(rng: random.Random, kind: str) -> str:
    container = rng.choice(OTHER_CONTAINERS[kind])
    style = rng.random()
    if kind in ("nav", "header", "footer") and style < 0.7 or style < 0.2:
        inside = "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(1, 7))) + "</ul>"
    elif style < 0.6:
        inside = "".join(f"<p>{_words(rng, 3, 60)}.</p>" for _ in range(rng.randint(1, 3)))
    else:
        inside = _words(rng, 1, 30) + rng.choice([".", "", "!"])
    if kind == "footer" and rng.random() < 0.6:
        inside = f"&copy; {_words(rng, 1, 12)}." + (inside if rng.random() < 0.3 else "")
    return container.replace("{}", inside)


def _article(rng: random.Random) -> str:
    blocks = [f"<h1 data-main>{_words(rng, 1, 9)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.75:
            blocks.append(f"<p data-main>{_words(rng, 1, 90)}.</p>")
        elif kind < 0.82:
            tag = rng.choice(["h2", "h3", "pre", "blockquote", "figcaption"])
            blocks.append(f"<{tag} data-main>{_words(rng, 1, 12)}</{tag}>")
        elif kind < 0.88:
            blocks.append("<ul>" + "".join(f"<li data-main>{_words(rng, 1, 14)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.91:
            blocks.append("<table><tr>" + "".join(f"<td data-main>{_words(rng, 1, 4)}</td>" for _ in range(4)) + "</tr></table>")
        elif kind < 0.94:
            blocks.append(f"<div data-main>{_words(rng, 5, 60)}.</div>")
        else:
            blocks.append(_other(rng, rng.choice(["aside", "notice", "form"])))
    if rng.random() < 0.15:
        blocks.append(_other(rng, "comments"))
    opening, closing = rng.choice(MAIN_WRAPPERS)
    return opening + "".join(blocks) + closing


def labelled_pages(number: int = 400, seed: int = 3) -> list[str]:
    """``number`` pages, the same ones for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(number):
        before = [_other(rng, k) for k in ("header", "nav", "notice") if rng.random() < 0.7]
        after = [_other(rng, k) for k in ("comments", "aside", "form", "notice", "footer") if rng.random() < 0.5]
        pages.append("<html><body>" + "".join(before) + _article(rng) + "".join(after) + "</body></html>")
    return pages
