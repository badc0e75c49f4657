"""Labelled web pages to train the extractor on: made-up pages of many layouts, whose main text is known.

Each block is written with its label, so pages need no annotation. The words mean nothing; the
layouts, tags and class names are those that web pages commonly use.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, field

CONTENT_CLASSES = ["content", "post", "entry", "article-body", "story", "text", "main-content", "post-content", "page"]
ADVERT_CLASSES = ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot"]
NOTICE_CLASSES = ["cookie", "cookie-notice", "consent", "notice", "alert", "gdpr", "popup", "newsletter", "subscribe"]
SIDEBAR_CLASSES = ["sidebar", "side", "widget", "related", "recommended", "popular", "share", "social", "tags", "author-box"]
COMMENT_CLASSES = ["comments", "comment", "comment-list", "replies", "disqus", "responses", "discussion"]
NAVIGATION_CLASSES = ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "topbar", "pagination", "toc"]

# Share of pages without telling containers, so that the model learns from texts as well.
PLAIN_PAGES = 0.27


@dataclass
class PageWriter:
    """Writes one page; ``labels`` has True for each block that belongs to the main text."""

    draw: random.Random
    html: list[str] = field(default_factory=list)
    labels: list[bool] = field(default_factory=list)

    def words(self, low: int, high: int) -> str:
        letters = "aeioulnrstdm"
        found = ["".join(self.draw.choices(letters, k=self.draw.randint(2, 9))) for _ in range(self.draw.randint(low, high))]
        return " ".join(found).capitalize()

    def block(self, tag: str, main: bool, low: int, high: int, end: str = ".", link: bool = False) -> None:
        text = self.words(low, high) + end
        self.html.append(f'<{tag}><a href="/x">{text}</a></{tag}>' if link else f"<{tag}>{text}</{tag}>")
        self.labels.append(main)

    def box(self, tag: str, names: list[str], write) -> None:
        kind = self.draw.choice(["class", "class", "id"]) if names else None
        self.html.append(f'<{tag} {kind}="{self.draw.choice(names)}">' if names else f"<{tag}>")
        write()
        self.html.append(f"</{tag}>")

    def links(self) -> None:
        self.html.append("<ul>")
        for _ in range(self.draw.randint(2, 7)):
            self.block("li", False, 1, 3, "", link=True)
        self.html.append("</ul>")

    def prose(self, main: bool, least: int, most: int) -> None:
        for _ in range(self.draw.randint(least, most)):
            self.block("p", main, *self.draw.choice([(1, 5), (6, 20), (20, 90)]), self.draw.choice([".", ".", ".", ""]))

    def aside(self) -> None:
        """Something that isn't main text, which may stand inside the article as well."""
        kind = self.draw.randrange(6)
        if kind == 0:
            self.box("div", ADVERT_CLASSES, lambda: self.block(self.draw.choice(["p", "div", "span"]), False, 2, 25))
        elif kind == 1:
            self.box("div", NOTICE_CLASSES, lambda: self.prose(False, 1, 2))
        elif kind == 2:
            self.box(self.draw.choice(["aside", "div"]), SIDEBAR_CLASSES, self.draw.choice([self.links, lambda: self.prose(False, 1, 3)]))
        elif kind == 3:
            self.box("form", [], lambda: (self.block("label", False, 1, 4, ""), self.block("button", False, 1, 2, "")))
        elif kind == 4:
            self.box("aside", [], lambda: self.prose(False, 1, 3))
        else:
            self.box(self.draw.choice(["div", "section"]), COMMENT_CLASSES, lambda: self.prose(False, 1, 6))

    def article(self) -> None:
        self.block("h1", True, 2, 12, self.draw.choice(["", "."]))
        for _ in range(self.draw.randint(1, 4)):
            self.prose(True, 0, 5)
            extra = self.draw.randrange(8)
            if extra == 0:
                self.block(self.draw.choice(["h2", "h3"]), True, 1, 8, "")
            elif extra == 1:
                self.box(self.draw.choice(["ul", "ol"]), [], lambda: [self.block("li", True, 2, 20) for _ in range(3)])
            elif extra == 2:
                self.block(self.draw.choice(["blockquote", "pre", "td", "figcaption"]), True, 2, 30)
            elif extra == 3:
                self.aside()

    def menu(self, tag: str) -> None:
        """Links beside each other, or their bare words, in one block."""
        names = [self.words(1, 2) for _ in range(self.draw.randint(2, 6))]
        shown = [f'<a href="/x">{n}</a>' for n in names] if self.draw.random() < 0.7 else names
        self.html.append(f"<{tag}>{' '.join(shown)}</{tag}>")
        self.labels.append(False)

    def plain_page(self) -> None:
        """A page whose boxes have no telling tag or name, so that only the texts and their order show what is main."""
        table = self.draw.random() < 0.4
        cell, depth = "td" if table else "div", self.draw.randint(0, 3)
        self.html.append("<!DOCTYPE html><html><body>" + "<table><tr>" * table)
        if self.draw.random() < 0.8:
            self.menu(cell) if self.draw.random() < 0.6 else self.box(cell, [], self.links)
        self.html.append(f"<{cell}>" * table + "<div>" * depth)
        self.article()
        self.html.append("</div>" * depth + f"</{cell}>" * table)
        for _ in range(self.draw.randint(0, 2)):
            self.draw.choice([self.aside, lambda: self.box(cell, [], self.links), lambda: self.menu(cell)])()
        if self.draw.random() < 0.6:
            self.block(cell, False, 1, 8, " ©")
        self.html.append("</tr></table>" * table + "</body></html>")

    def page(self) -> None:
        if self.draw.random() < PLAIN_PAGES:
            return self.plain_page()
        self.html.append("<!DOCTYPE html><html><body>")
        if self.draw.random() < 0.4:
            self.box("header", [], lambda: self.block(self.draw.choice(["p", "div", "h1", "h2"]), False, 1, 6, ""))
        if self.draw.random() < 0.8:
            self.box(*self.draw.choice([("nav", []), ("div", NAVIGATION_CLASSES)]), self.links)
        for _ in range(self.draw.randint(0, 2)):
            self.aside()
        self.box(*self.draw.choice([("article", []), ("article", []), ("main", []), ("div", CONTENT_CLASSES)]), self.article)
        for _ in range(self.draw.randint(0, 3)):
            self.aside()
        if self.draw.random() < 0.8:
            self.box(*self.draw.choice([("footer", []), ("footer", []), ("div", ["footer", "copyright", "legal"])]), lambda: self.block("p", False, 2, 20))
        self.html.append("</body></html>")


def labelled_pages(count: int = 600, seed: int = 1) -> list[tuple[str, list[bool]]]:
    """``count`` pages and the labels of their text blocks, in page order."""
    pages = []
    for number in range(count):
        writer = PageWriter(random.Random(f"{seed}-{number}"))
        writer.page()
        pages.append(("".join(writer.html), writer.labels))
    return pages
