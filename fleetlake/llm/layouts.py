"""Synthetic page layouts built from real text, with known main content, for training the block labeller.

A corpus sample covers few layouts. Rendering its text in many others, with the same kind of text in the article and
the boilerplate, teaches the labeller to rely on structure, even when tags and class names are uninformative.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from fleetlake.llm.html_blocks import TRAITS

# Synthetic boilerplate phrases typical of each page section.
STOCK_PHRASES = {
    "menu": ("Home", "About us", "Contact", "Skip to content", "Next page"),
    "header": ("Welcome", "Sign in"),
    "footer": ("© All rights reserved.", "Privacy policy", "Terms of use"),
    "sidebar": ("Archives", "Categories", "Most read"),
    "notice": (
        "We use cookies to improve your experience. By using this site you accept them.",
        "Accept all",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save!"),
    "form": ("Subscribe to our newsletter", "Your email address", "Search", "Submit"),
    "comments": ("Comments", "Leave a reply", "3 responses"),
    "teaser": ("Related articles", "Share this", "Read more"),
}


class SyntheticPage:
    """A randomly generated HTML page. ``main`` collects the text of its main-content blocks."""

    def __init__(self, texts: Sequence[str], random: Random):
        self.texts = texts
        self.random = random
        self.main = set()
        self.telling = random.choice((1.0, 0.5, 0.0))
        self.named, self.wrapped = self._chance(0.7 * self.telling + 0.2), self._chance(
            0.6
        )
        self.kind = random.choice(("article", "article", "main"))
        self.nesting = random.choice((0, 0.05, 0.6))
        self.stands_out = self.named and (self.kind == "article" or not self.wrapped)

    def page(self) -> str:
        boilerplate_prob = self.random.choice((0.15, 0.3, 0.55))
        above = self._parts(
            boilerplate_prob, "notice", "header", "menu", "advert", "form", "sidebar"
        )
        below = self._parts(
            boilerplate_prob, "teaser", "comments", "advert", "sidebar", "form"
        )
        content = self._article() if self._chance(0.95) else ""
        if self.wrapped and self._chance(0.7):
            content = self._box(
                "main",
                self._parts(0.2, "menu", "advert")
                + content
                + self._parts(0.3, "comments"),
            )
        template = (
            "<table><tr><td>{}<td>{}<td>{}<tr><td>{}</table>"
            if self._chance(0.15)
            else "{}{}{}{}"
        )
        body = template.format(
            above, content, below, self._parts(0.85, "footer")
        ) + self._parts(0.15, "notice")
        if self.wrapped and self._chance(0.5):
            body = self._box("main", body, self._chance(0.2))
        return f"<html><body>{content if self._chance(0.05) else body}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _text(self, max_words: int = 400) -> str:
        words = self.random.choice(self.texts).split(maxsplit=max_words)[:max_words]
        return " ".join(
            words if max_words > 20 else words[: self.random.randint(1, max_words)]
        )

    def _box(self, trait: str, inner_html: str, semantic: bool | None = None) -> str:
        tags, class_names = (names.split() for names in TRAITS[trait])
        if not (self._chance(self.telling) if semantic is None else semantic):
            return (
                f"<table><tr><td>{inner_html}</table>"
                if self._chance(0.1)
                else f"<div>{inner_html}</div>"
            )
        if tags and self._chance(0.5):
            return f"<{tags[0]}>{inner_html}</{tags[0]}>"
        return f'<div class="{self.random.choice(class_names)}">{inner_html}</div>'

    def _article(self) -> str:
        semantic, kind = self.named, self.kind
        title = (
            self._kept(self.random.choice(("h1", "h1", "h1", "h2")), self._text(12))
            if self._chance(0.85)
            else ""
        )
        if semantic and self._chance(0.2):
            title = f"<header>{title}{f'<p>{escape(self._text(6))}</p>' * self._chance(0.5)}</header>"
        paragraph_tag = self.random.choice(("p", "p", "p", "p", "p", "div", "br"))
        blocks = []
        for _ in range(self.random.choice((1, 1, 2, 3, 4, 6, 9, 14, 24))):
            depth = sum(self._chance(self.nesting) for _ in range(1 + semantic))
            blocks.append(
                "<div>" * depth
                + self._content(paragraph_tag, semantic)
                + "</div>" * depth
            )
            if self._chance(0.1):
                blocks.append(
                    self._part(
                        self.random.choice(
                            ("advert", "sidebar", "teaser", "form", "notice")
                        ),
                        True,
                    )
                )
        ending = "".join(
            self._part(trait, True)
            for trait in ("menu", "footer", "comments")
            if self._chance(0.12)
        )
        body = (
            f"<div>{''.join(blocks)}</div>" if self._chance(0.25) else "".join(blocks)
        )
        return (
            self._box(kind, title + body + ending, semantic)
            if semantic or self._chance(0.8)
            else title + body + ending
        )

    def _content(self, paragraph_tag: str, semantic: bool) -> str:
        draw = self.random.random()
        item_range = range(self.random.randint(2, 5))
        if draw < 0.08:
            section = self._kept("h2", self._text(8)) + self._kept(
                paragraph_tag, self._text()
            )
            return f"<section>{section}</section>" if self._chance(0.3) else section
        if draw < 0.13:
            return f"<ul>{''.join(self._kept('li', self._text(self.random.choice((6, 40)))) for _ in item_range)}</ul>"
        if draw < 0.16:
            cells = "".join(
                self._kept("td", self._text(self.random.choice((3, 3, 400))))
                for _ in item_range
            )
            return f"<table><tr>{cells}</tr></table>"
        if draw < 0.18 and semantic:
            return self._kept(
                paragraph_tag,
                self.random.choice(STOCK_PHRASES["footer"]) + " " + self._text(4),
            )
        return self._kept(
            "blockquote" if draw < 0.23 else paragraph_tag,
            self._text(3 if draw > 0.93 else 400),
        )

    def _kept(self, tag: str, text: str) -> str:
        self.main.add(text)
        words = escape(text).split(" ")
        if (self.named or len(words) > 2) and self._chance(0.2):
            link_start = self.random.choice((0, self.random.randrange(len(words))))
            link_span = slice(
                link_start, link_start + self.random.randint(1, 12 if self.named else 6)
            )
            words[link_span] = [f"<a>{' '.join(words[link_span])}</a>"]
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _parts(self, probability: float, *traits: str) -> str:
        return "".join(
            self._part(trait) for trait in traits if self._chance(probability)
        )

    def _part(self, trait: str, semantic: bool | None = None) -> str:
        """Render a boilerplate section. It may hold arbitrary prose only if markup distinguishes it from the article."""
        semantic = self._chance(self.telling) if semantic is None else semantic
        phrase = escape(
            self.random.choice(STOCK_PHRASES[trait])
            if self._chance(0.5)
            else self._text(4)
        )
        item_range, tag = range(self.random.randint(1, 4)), self.random.choice(
            ("p", "div", "span")
        )
        if trait == "comments":
            has_authors = self._chance(0.7)
            item_tag = self.random.choice(("div", "li", "article")[: 2 + semantic])
            authors = (
                f"<{tag}>{escape(self._text(2))}</{tag}>" * has_authors
                for _ in item_range
            )
            comments = "".join(
                f"<{item_tag}>{author}<p>{escape(self._text())}</p></{item_tag}>"
                for author in authors
            )
            inner_html = (
                f"<h3>{phrase}</h3>"
                * (not (semantic or has_authors) or self._chance(0.6))
                + comments
            )
        elif (semantic or self.stands_out) and self._chance(0.3):
            tag = self.random.choice(
                ("p", "p", "div", "blockquote", "li", "article")[: 5 + semantic]
            )
            inner_html = "".join(
                f"<{tag}>{escape(self._text())}</{tag}>" for _ in item_range
            )
        elif trait == "header":
            tag = self.random.choice(("h1", "div")) if semantic else "div"
            inner_html = f"<{tag}>{phrase}</{tag}>" + self._links(2) * self._chance(0.5)
        elif trait == "menu":
            inner_html = self._links(2)
        elif trait in ("sidebar", "teaser"):
            inner_html = f"<h3>{phrase}</h3>" * self._chance(0.6) + self._links(12)
        elif trait == "form":
            inner_html = f"<label>{phrase}</label><input><button>{escape(self._text(2))}</button>"
        else:
            inner_html = (
                f"<{tag}>{phrase * self._chance(0.6)} {escape(self._text(21))}</{tag}>"
            )
            inner_html += self._links(3) * self._chance(0.3)
        return self._box(trait, inner_html, semantic)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{escape(self._text(max_words))}</a>"
            for _ in range(self.random.randint(1, 6))
        ]
        tag = self.random.choice(("li", "li", "li", "p", "div", "span", "span"))
        return self.random.choice((" ", " | " * (tag == "span"))).join(
            f"<{tag}>{link}</{tag}>" for link in links
        )
