"""Labelled training pages for the extraction of main texts.

Pages are put together from an article and the parts that sites put around
and into it. Every part that is not article text carries the attribute
``data-drop``, from which the training rows take their labels. A third of the
pages have neither telling tags nor telling names, as sites with generated or
foreign class names do.
"""

from __future__ import annotations

import random
import re

#: Words of class and id attributes by part, and tags that parts may have.
PARTS = {
    "menu": ("nav menu navbar main-menu site-nav breadcrumbs pagination nav-links", "nav nav div ul"),
    "header": ("header site-header masthead topbar page-header logo branding", "header header div"),
    "footer": ("footer site-footer copyright page-footer colophon legal", "footer footer div"),
    "sidebar": ("sidebar side widget widget-area rail aside secondary", "aside aside div section"),
    "notice": ("cookie-notice consent gdpr-banner notice alert popup modal-overlay privacy-notice site-notice", "div div section dialog"),
    "advert": ("ad ads advert advertisement ad-slot sponsored promo banner adsbygoogle ad-container", "div div aside section"),
    "form": ("search-form newsletter login contact-form subscribe signup", "form form div"),
    "comments": ("comments comment-list discussion replies user-comments respond reader-comments disqus", "section div ol aside"),
    "related": ("related share social-links recommended popular read-next tags more-stories", "div section aside ul"),
}
ARTICLE = "article content main-content post entry-content story article-body post-content text body-text main"


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("aeioubcdfghlmnprst") for _ in range(rng.choice((2, 3, 4, 5, 7, 9)))) for _ in range(count))


def _prose(rng: random.Random, sentences: int) -> str:
    found = []
    for _ in range(sentences):
        text = _words(rng, rng.randint(1, 18))
        found.append((text[0].upper() + text[1:]).replace(" ", ", " if rng.random() < 0.1 else " ", 1) + ".")
    text = " ".join(found)
    if rng.random() < 0.2:
        text = f"<{(tag := rng.choice(('b', 'em', 'strong', 'i')))}>{text}" + (f"</{tag}>" if rng.random() < 0.7 else "<br>")
    return text + (f' <a href="/x">{_words(rng, 2)}</a>' if rng.random() < 0.15 else "")


def _links(rng: random.Random) -> str:
    end = lambda: rng.choice(("",) * 9 + (".", "!", ", etc."))
    items = "".join(f'<li><a href="/x">{_words(rng, rng.randint(1, 4))}{end()}</a></li>' for _ in range(rng.randint(2, 12)))
    return f"<ul>{items}</ul>"


def _filling(rng: random.Random, part: str) -> str:
    if part == "menu" or part == "related" and rng.random() < 0.7:
        return _links(rng) if rng.random() < 0.8 else " | ".join(f'<a href="/x">{_words(rng, 1)}</a>' for _ in range(rng.randint(2, 8)))
    if part == "form":
        return f'<label>{_words(rng, 2)}</label><input name="q"><p>{_prose(rng, 1)}</p><button>{_words(rng, 1)}</button>'
    if part == "comments":
        each = lambda: f'<div class="{rng.choice(("comment", "reply", "c", "item"))}"><b>{_words(rng, 1)}</b><p>{_prose(rng, rng.randint(1, 5))}</p></div>'
        return (f"<h3>{_words(rng, 2)}</h3>" if rng.random() < 0.6 else "") + "".join(each() for _ in range(rng.randint(1, 8)))
    if part in ("header", "sidebar") and rng.random() < 0.6:
        return f"<{(tag := rng.choice(('h1', 'h2', 'h3', 'p')))}>{_words(rng, 3)}</{tag}>{_links(rng)}"
    text = _prose(rng, rng.randint(1, 4))
    return text if rng.random() < 0.5 else f"<p>{text}</p>" + ("<button>OK</button>" if part == "notice" else "")


def _part(rng: random.Random, part: str) -> str:
    words, tags = (choices.split() for choices in PARTS[part])
    tag = rng.choice(tags)
    plain = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
    name = "" if plain else f' {rng.choice(("class", "class", "id"))}="{rng.choice(words)}{rng.choice(("", "", " box", " clearfix"))}"'
    return f"<{tag}{name} data-drop>{_filling(rng, part)}</{tag}>"


def _article(rng: random.Random, least: int) -> str:
    blocks = [f"<h1>{_words(rng, rng.randint(1, 10))}</h1>"] if rng.random() < 0.85 else []
    if rng.random() < 0.2:
        blocks = [f"<header>{''.join(blocks)}<p>{_words(rng, 4)}</p></header>"]
    for _ in range(max(least, rng.choice((1, 1, 2, 3, 5, 8, 14, 25)))):
        kind = rng.random()
        if kind < 0.82:
            blocks.append(f"<p>{_prose(rng, rng.choice((1, 1, 2, 4, 8, 15)))}" + ("</p>" if rng.random() < 0.9 else ""))
        elif kind < 0.88:
            blocks.append(f"<h2>{_words(rng, rng.randint(1, 6))}</h2>")
        elif kind < 0.92:
            blocks.append("<ul>" + "".join(f"<li>{_prose(rng, 1)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.94:
            blocks.append(f"<blockquote><p>{_prose(rng, 2)}</p></blockquote>")
        elif kind < 0.96:
            blocks.append("<table>" + f"<tr><td>{_words(rng, 2)}</td><td>{_words(rng, 1)}</td></tr>" * 3 + "</table>")
        elif kind < 0.97:
            blocks.append(f"<figure><img><figcaption>{_words(rng, 6)}</figcaption></figure>")
        else:
            blocks.append(_part(rng, rng.choice(("advert", "advert", "related", "form", "notice"))))
    if rng.random() < 0.1:
        blocks.append(_part(rng, rng.choice(("comments", "related", "footer"))))
    tag = rng.choice(("article", "article", "article", "main", "div", "section"))
    name = f' class="{rng.choice(ARTICLE.split())}"' if rng.random() < (0.4 if tag in ("article", "main") else 0.9) else ""
    return f"<{tag}{name}>{''.join(blocks)}</{tag}>"


def _disguised(rng: random.Random, html: str) -> str:
    """The page with plain elements only, whose names mean nothing or are left out."""
    names: dict[str, str] = {}
    bare = rng.random() < 0.5
    html = re.sub(r"(</?)(?:article|aside|dialog|footer|header|main|nav|section)\b", r"\1div", html)
    return re.sub(r' (?:class|id)="([^"]*)"', lambda m: "" if bare else f' class="{names.setdefault(m[1], "x" + _words(rng, 1))}"', html)


def labelled_page(number: int) -> str:
    """The training page of a number; always the same one."""
    rng = random.Random(number)
    parts = list(PARTS)
    before = [_part(rng, p) for p in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.35]
    after = [_part(rng, p) for p in ("comments", "related", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.4]
    rng.shuffle(before)
    disguised = number % 3 == 0
    article = _article(rng, 3 if disguised else 1)
    if rng.random() < 0.3:
        after.insert(0, _part(rng, rng.choice(parts)))
    for _ in range(rng.choice((0, 0, 1, 2))):
        inside = after.pop(0) if after and rng.random() < 0.5 else ""
        name = rng.choice(("wrapper", "container", "page", "row", "site", "layout"))
        article = f'<div class="{name}">{article}{inside}</div>'
    html = f"<html><head><title>{_words(rng, 3)}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"
    return _disguised(rng, html) if disguised else html
