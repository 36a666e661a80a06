"""Labelled pages for training the extraction of main text.

The pages are made up.  Each joins one of the usual ways to mark up an
article with some of the parts that surround or interrupt articles on the
web, under the names that web designers commonly give them.
"""

from __future__ import annotations

import random

_ARTICLE_TAGS = ("article", "main", "section")
_ARTICLE_NAMES = "article content post entry story body text blog news prose markdown".split()

_OTHER_TAGS = ("nav", "header", "footer", "aside", "form")
_OTHER_NAMES = (
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toolbar header masthead topbar logo footer copyright "
    "legal imprint sidebar side aside widget rail ad ads advert advertisement adsense sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notification alert warning message popup modal overlay dialog newsletter subscribe "
    "subscription signup login search form comment comments discussion respond replies reply disqus related recommended "
    "recommendations more trending popular share sharing social tags tagcloud byline meta disclaimer skip").split()

_SENTENCE = "The river rose again in the night and the lower road was closed until noon."
_WORD = "More news"

_ARTICLE_PARTS = (
    "<p>{t}</p>", "<p>{t} <a href='/a'>{w}</a> {t}</p>", "<p><b>{t}</b></p>", "<p><em>{t}</em><br>{t}</p>", "<h2>{w}</h2><p>{t}</p>",
    "<ul><li>{t}</li><li>{t}</li></ul>", "<ol><li>{t}</li></ol>", "<blockquote><p>{t}</p></blockquote>", "<pre>{t}</pre>",
    "<table><tr><th>{w}</th><td>{t}</td></tr></table>", "<figure><figcaption>{t}</figcaption></figure>", "<div><p>{t}</p></div>",
    "<section><h3>{w}</h3><p>{t}</p></section>", "{t}")
_OTHER_PARTS = (
    "{t}", "<p>{t}</p>", "<p>{t}</p><p>{t}</p>", "<h1>{w}</h1>", "<h2>{w}</h2><p>{t}</p>", "<h3>{w}</h3><ul><li>{t}</li></ul>",
    "<ul><li><a href='/b'>{w}</a></li><li><a href='/c'>{w}</a></li></ul>", "<a href='/d'>{w}</a> <a href='/e'>{w}</a>",
    "<p>{t} <a href='/f'>{w}</a></p>", "<div><p>{t}</p></div>", "<div><h2>{w}</h2><p>{t}</p></div>", "<label>{w}</label><input name='q'>",
    "<ol><li><p>{t}</p></li><li><p>{t}</p></li></ol>", "<span>{w}</span>")


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """Pages whose elements carry ``data-label="main"`` or ``"other"``; the same seed gives the same pages."""
    draw = random.Random(seed)
    return [_page(draw).replace("{t}", _SENTENCE).replace("{w}", _WORD) for _ in range(count)]


def _page(draw: random.Random) -> str:
    title = draw.choice(("<h1>{t}</h1>", "<h1>{w}</h1>", "<header><h1>{t}</h1></header>", "<h2>{t}</h2>", ""))
    parts = [title, *draw.choices(_ARTICLE_PARTS, k=draw.randint(1, 6))]
    if draw.random() < 0.5:
        parts.insert(draw.randint(1, len(parts)), _other(draw))
    inside = "".join(parts)
    kind = draw.random()
    before, after = ("".join(_other(draw) for _ in range(draw.randint(0, 3))) for _ in range(2))
    if kind < 0.1:
        return f'<html><head><title>{{w}}</title></head><body data-label="main">{before}{inside}{after}</body></html>'
    if kind < 0.5:
        article = f'<{(tag := draw.choice(_ARTICLE_TAGS[:2]))} data-label="main">{inside}</{tag}>'
    else:
        tag = draw.choice(("div", "div", *_ARTICLE_TAGS))
        names = " ".join(draw.sample(_ARTICLE_NAMES, draw.randint(1, 2)))
        article = f'<{tag} {draw.choice(("class", "id"))}="{names}" data-label="main">{inside}</{tag}>'
    if draw.random() < 0.3:
        article = f'<div data-label="other">{_other(draw)}{article}{_other(draw)}</div>'
    return f"<html><head><title>{{w}}</title></head><body>{before}{article}{after}</body></html>"


def _other(draw: random.Random) -> str:
    """A part that does not belong to the article, known by its tag or by a name."""
    inside = "".join(draw.choices(_OTHER_PARTS, k=draw.randint(1, 3)))
    if draw.random() < 0.3:
        tag = draw.choice(_OTHER_TAGS)
        return f'<{tag} data-label="other">{inside}</{tag}>'
    tag = draw.choice(("div", "div", "div", "section", "ul", "p", *_OTHER_TAGS))
    names = " ".join(draw.sample(_OTHER_NAMES, draw.randint(1, 2)))
    return f'<{tag} {draw.choice(("class", "id"))}="{names}" data-label="other">{inside}</{tag}>'
