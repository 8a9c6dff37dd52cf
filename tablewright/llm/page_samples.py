"""Labelled pages to train the content model on: made-up text in many common layouts.

Elements carry ``data-content``, ``1`` for the article and its parts and ``0`` for all else;
elements without it are labelled as their parents are.
"""

from __future__ import annotations

from random import Random

OTHER = {
    "nav": ['<nav data-content="0">{links}</nav>', '<div class="menu" data-content="0">{links}</div>', '<ul id="navigation" data-content="0">{items}</ul>', '<div class="breadcrumbs" data-content="0">{links}</div>', '<div role="navigation" data-content="0">{links}</div>'],
    "top": ['<header data-content="0"><h1>{title}</h1>{links}</header>', '<div id="header" data-content="0"><p>{title}</p></div>', '<div class="site-header" data-content="0">{links}<p>{line}</p></div>'],
    "end": ['<footer data-content="0">&copy; {text}</footer>', '<div class="footer" data-content="0"><p>{line}</p>{links}</div>', '<footer data-content="0"><p>{line}</p><p>{text}</p></footer>', '<div id="copyright" data-content="0">{line}</div>'],
    "side": ['<aside data-content="0"><h3>{title}</h3>{items}</aside>', '<div class="sidebar" data-content="0"><h2>{title}</h2><p>{text}</p></div>', '<div class="related-posts" data-content="0">{links}</div>', '<aside data-content="0"><p>{text}</p></aside>', '<div class="widget" data-content="0">{items}</div>'],
    "advert": ['<div class="ad" data-content="0">{text}</div>', '<div class="advert" data-content="0"><p>{text}</p></div>', '<div id="sponsored" data-content="0"><a href="/x">{line}</a></div>', '<div class="promo banner" data-content="0">{line}</div>'],
    "notice": ['<div class="cookie-notice" data-content="0"><p>{text}</p><button>{word}</button></div>', '<div id="consent" data-content="0">{text}</div>', '<div class="alert" role="alert" data-content="0">{line}</div>', '<div class="popup" data-content="0"><p>{text}</p></div>', '<dialog data-content="0"><p>{text}</p></dialog>'],
    "form": ['<form data-content="0"><label>{word}</label><input name="q"><button>{word}</button></form>', '<form class="newsletter" data-content="0"><p>{text}</p><select><option>{word}<option>{word}</select></form>'],
    "comments": ['<section class="comments" data-content="0"><h2>{title}</h2><div><p>{text}</p></div><div><p>{text}</p></div></section>', '<div id="comments" data-content="0"><ul><li><p>{text}</p><li><p>{line}</p></ul></div>', '<ol class="comment-list" data-content="0"><li>{text}</li><li>{text}</li></ol>'],
    "share": ['<div class="share" data-content="0">{links}</div>', '<ul class="social" data-content="0">{items}</ul>'],
}
ARTICLES = ['<article data-content="1">{}</article>', '<article class="post" data-content="1">{}</article>', '<main data-content="1">{}</main>', '<div class="content" data-content="1">{}</div>', '<div id="article-body" data-content="1">{}</div>', '<div class="entry-content" data-content="1">{}</div>', '<section class="story" data-content="1">{}</section>', '<main data-content="0"><article data-content="1">{}</article></main>', '<div class="wrapper" data-content="0"><div data-content="1">{}</div></div>']
PARTS = ["<p>{text}</p>"] * 6 + ["<p>{line}</p>", "<p>{word}.</p>", "<p><b>{text}<br><p>{text}", "<h2>{title}</h2>", "<ul><li>{line}</li><li>{text}</li></ul>", "<ol><li>{line}<li>{line}</ol>", "<blockquote><p>{text}</p></blockquote>", "<pre>{text}</pre>", "<table><tr><td>{word}<td>{line}</table>", "<figure><figcaption>{line}</figcaption></figure>", "<div><p>{text}</p><p>{line}</p></div>", '<p>{text} <a href="/x">{word}</a> {text}</p>', "<section><h3>{title}</h3><p>{text}</p></section>", "<header><h1>{title}</h1></header>"]


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    rng = Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def fill(form: str) -> str:
        def sentence(low: int, high: int) -> str:
            return ". ".join(words(3, 14).capitalize() for _ in range(rng.randint(low, high))) + "."

        parts = {
            "word": lambda: words(1, 1), "title": lambda: words(2, 9).capitalize(), "line": lambda: sentence(1, 1), "text": lambda: sentence(1, 7),
            "links": lambda: "".join(f'<a href="/{k}">{words(1, 3)}</a> ' for k in range(rng.randint(2, 8))),
            "items": lambda: "<ul>" + "".join(f'<li><a href="/{k}">{words(1, 3)}</a></li>' for k in range(rng.randint(2, 8))) + "</ul>",
        }
        for name, make in parts.items():
            while f"{{{name}}}" in form:
                form = form.replace(f"{{{name}}}", make(), 1)
        return form

    def other(*kinds: str, often: float = 0.6) -> str:
        return "".join(fill(rng.choice(OTHER[k])) for k in kinds if rng.random() < often)

    pages = []
    for _ in range(count):
        short = rng.random() < 0.25
        parts = [fill("<p>{text}</p>")] if short else [fill(rng.choice(PARTS)) for _ in range(rng.randint(1, 14))]
        if rng.random() < (0.3 if short else 0.7):
            parts.insert(0, fill("<h1>{title}</h1>"))
        if rng.random() < 0.3:
            parts.insert(rng.randint(0, len(parts)), other("advert", "share", "form", often=0.4))
        if rng.random() < 0.25:
            parts.append(other("comments", "share", "side"))
        if rng.random() < 0.08:  # a page of nothing but text
            body = f'<body data-content="1">{"".join(parts)}</body>'
        else:
            before, after = other("notice", often=0.3) + other("top", "nav", "advert"), other("comments", often=0.3) + other("side", "form", "end")
            body = f'<body data-content="0">{before}{rng.choice(ARTICLES).format("".join(parts))}{after}</body>'
        if rng.random() < 0.2:  # a fragment without a frame
            pages.append(body.removeprefix('<body data-content="0">').removesuffix("</body>"))
        else:
            pages.append(f'<html data-content="0"><head><title>{words(3, 8)}</title></head>{body}</html>')
    return pages
