"""Made-up web pages with labels, to fit the judge of page elements.

Each page has an article among menus, notices, adverts, forms, sidebars, reader
comments and a footer, in markup that varies from page to page: with elements that
name their purpose, with class names that do, or with neither.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

LABEL = "data-part-of-article"

_ARTICLE = ["article", "main", "div class='article-body'", "div id='content'", "section class='post'",
            "div class='entry-content'", "div class='story'", "div role='main'", "div"]
_NOISE = {
    "menu": ["nav", "ul class='menu'", "div class='navbar'", "div id='nav'", "ul"],
    "header": ["header", "div class='header'", "div id='masthead'", "div class='top'"],
    "notice": ["div class='notice'", "div class='cookie-banner'", "div class='alert'", "dialog", "p class='notice'"],
    "advert": ["div class='ad'", "div class='advert'", "aside class='sponsored'", "div id='ad-1'", "p class='promo'"],
    "form": ["form", "form class='newsletter'", "div class='subscribe'", "form class='login'"],
    "sidebar": ["aside", "div class='sidebar'", "div class='related'", "section class='widget'", "div id='side'"],
    "comments": ["section class='comments'", "div id='comments'", "ol class='comment-list'", "div class='responses'"],
    "footer": ["footer", "div class='footer'", "div id='footer'", "div class='copyright'"],
}


def _sentences(r: random.Random, n: int) -> str:
    """Meaningless prose; some of it without any punctuation."""
    style = r.random()
    out = []
    for _ in range(n):
        words = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(1, 9))) for _ in range(r.randint(3, 18))]
        if style > 0.15:
            words = [w + "," * (r.random() < 0.08) for w in words]
        out.append(" ".join(words).capitalize() + "." * (style > 0.15))
    return " ".join(out)


def _links(r: random.Random, n: int) -> str:
    item = r.choice(["<li><a href='#'>{}</a></li>", "<a href='#'>{}</a> "])
    return "".join(item.format(_sentences(r, 1)[:r.randint(3, 25)]) for _ in range(n))


def _noise(r: random.Random, kind: str) -> str:
    if kind in ("menu", "header"):
        body = _links(r, r.randint(2, 10))
        if kind == "header" and r.random() < 0.5:
            body = f"<h2>{_sentences(r, 1)[:20]}</h2>" + body
    elif kind == "form":
        body = f"<p>{_sentences(r, 1)}</p><label>{_sentences(r, 1)[:12]}</label><input><button>ok</button>"
    elif kind == "comments":
        body = "".join(f"<div class='comment'><b>{_sentences(r, 1)[:9]}</b><p>{_sentences(r, r.randint(1, 4))}</p></div>"
                       for _ in range(r.randint(1, 6)))
    elif kind == "sidebar":
        body = f"<h3>{_sentences(r, 1)[:15]}</h3>" + r.choice([_links(r, 5), f"<p>{_sentences(r, 2)}</p>"])
    else:
        body = r.choice(["{}", "<p>{}</p>"]).format(_sentences(r, r.randint(1, 3)))
    tag = r.choice(_NOISE[kind])
    return f"<{tag} {LABEL}='0'>{body}</{tag.split()[0]}>"


def _article(r: random.Random) -> str:
    parts = [f"<h1>{_sentences(r, 1)}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.choice([1, 1, 2, 4, 8, 15, 30])):
        kind = r.random()
        text = _sentences(r, r.choice([1, 1, 2, 4, 8, 20]))
        if kind < 0.8:
            parts.append(f"<p>{text}</p>" if r.random() < 0.9 else f"<p><b>{text}<br>")
        elif kind < 0.87:
            parts.append(f"<h2>{text[:40]}</h2>")
        elif kind < 0.93:
            parts.append("<ul>" + "".join(f"<li>{_sentences(r, 1)}</li>" for _ in range(4)) + "</ul>")
        elif kind < 0.96:
            parts.append(f"<blockquote><p>{text}</p></blockquote>")
        else:
            parts.append(_noise(r, r.choice(["advert", "form", "sidebar", "notice"])))
    if r.random() < 0.2:
        parts.append(_noise(r, "comments"))
    tag = r.choice(_ARTICLE)
    return f"<{tag} {LABEL}='1'>{''.join(parts)}</{tag.split()[0]}>"


def training_pages(n: int = 700, seed: int = 5) -> Iterator[str]:
    r = random.Random(seed)
    for _ in range(n):
        some = lambda kinds: "".join(_noise(r, k) for k in kinds if r.random() < 0.5)
        body = (some(["notice", "header", "menu", "advert", "sidebar", "form"]) + _article(r)
                + some(["advert", "comments", "sidebar", "form", "notice", "footer"]))
        if r.random() < 0.4:
            body = f"<div class='{r.choice(['page', 'wrapper', 'container', ''])}'>{body}</div>"
        yield f"<html {LABEL}='0'><head><title>t</title></head><body>{body}</body></html>"
