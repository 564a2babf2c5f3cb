"""Labelled pages to train the page model on: common layouts filled with made-up words.

Each part of a layout says whether it is main text, so every leaf block has a
label.  Layouts mark their parts with elements, with classes or with ids, as
sites do, and leave some tags open.
"""

from __future__ import annotations

import random

from clinicflow.llm.page_text import Block, page_blocks

# Wrappers of parts around and within an article that aren't its text.
BOILERPLATE = {
    "menu": ('<nav><ul>{items}</ul></nav>', '<div class="menu"><ul>{items}</ul></div>', '<ul id="navigation">{items}</ul>', '<div role="navigation">{items}</div>'),
    "header": ('<header><div>{line}</div></header>', '<div class="site-header"><p>{line}</p></div>', '<div id="header">{line}</div>', '<div role="banner">{line}</div>'),
    "footer": ('<footer>&copy; {text}</footer>', '<div class="footer"><p>{text}</p></div>', '<div id="footer">{text}</div>', '<div role="contentinfo">{text}</div>'),
    "advert": ('<div class="ad">{text}</div>', '<div class="advert"><p>{text}</p></div>', '<div class="sponsored banner">{text}</div>', '<div id="ads"><a href="/x">{text}</a></div>', '<aside class="promo"><p>{text}</p></aside>'),
    "sidebar": ('<aside><h3>{line}</h3><p>{text}</p></aside>', '<div class="sidebar"><p>{text}</p><ul>{items}</ul></div>', '<div class="related"><ul>{items}</ul></div>', '<div role="complementary"><p>{text}</p></div>'),
    "notice": ('<div class="cookie-notice"><p>{text}</p></div>', '<div id="consent">{text}</div>', '<div class="newsletter"><p>{text}</p></div>', '<dialog><p>{text}</p></dialog>'),
    "form": ('<form><label>{line}</label><button>{word}</button></form>', '<form class="search"><p>{text}</p></form>'),
    "comments": ('<section class="comments"><h2>{line}</h2><p>{text}</p><p>{text}</p></section>', '<div id="comments"><div class="comment"><p>{text}</p></div></div>', '<ol class="comment-list"><li>{text}</li></ol>'),
    "share": ('<div class="share"><a href="/s">{word}</a></div>', '<div class="social">{items}</div>', '<p class="breadcrumb"><a href="/">{word}</a></p>'),
}
ARTICLES = (("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ('<div class="content">', "</div>"), ('<div id="article-body">', "</div>"),
            ('<div class="post entry">', "</div>"), ('<div role="main">', "</div>"), ("<div>", "</div>"))
MAIN = ("<p>{text}</p>",) * 8 + ("<p>{text}", "<p>{word}.</p>", "<p><b>{text}<br>", "<h2>{line}</h2>", "<ul><li>{text}</li><li>{line}</li></ul>", "<blockquote>{text}</blockquote>",
                                "<table><tr><td>{word}</td><td>{line}</td></tr></table>", '<p>{text} <a href="/r">{word}</a> {text}</p>', "<pre>{text}</pre>", "<figure><figcaption>{line}</figcaption></figure>")
_MARK = "\ue000"  # a private character in front of main text, taken off again once the blocks are cut


def labelled_pages(count: int = 400, seed: int = 7) -> list[tuple[list[Block], list[bool]]]:
    """``count`` pages as blocks with their labels, the same for the same ``seed``."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice("aeioulnrstdm") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def fill(part: str, mark: str) -> str:
        while "{" in part:
            part = part.replace("{items}", "".join(f'<li><a href="/{i}">{mark}{words(1, 3)}</a></li>' for i in range(rng.randint(2, 7))), 1)
            part = part.replace("{text}", mark + words(2, 60).capitalize() + rng.choice(("", ".", ".", ".")), 1)
            part = part.replace("{line}", mark + words(2, 9).capitalize(), 1).replace("{word}", mark + words(1, 1), 1)
        return part

    def other(*kinds: str) -> str:
        return "".join(fill(rng.choice(BOILERPLATE[k]), "") for k in kinds if rng.random() < 0.7)

    pages = []
    for _ in range(count):
        begin, end = rng.choice(ARTICLES)
        inner = fill(rng.choice(("<h1>{line}</h1>", "<header><h1>{line}</h1></header>", "<h1>{line}</h1>", "")), _MARK)
        for _ in range(rng.randint(1, 12)):
            inner += fill(rng.choice(MAIN), _MARK)
            if rng.random() < 0.06:
                inner += "</p>" + other(rng.choice(("advert", "share", "notice", "sidebar", "form")))
        if rng.random() < 0.2:
            inner += "</p>" + other("comments")
        page = (f"<html><head><title>{words(2, 9)}</title></head><body>" + other("notice", "header", "menu", "advert", "share", "form") + begin + inner + end
                + other("share", "comments", "sidebar", "advert", "form", "footer") + "</body></html>")
        blocks = page_blocks(page)
        labels = [_MARK in b.text for b in blocks]
        for b in blocks:
            b.text = b.text.replace(_MARK, "") or "-"
        pages.append((blocks, labels))
    return pages
