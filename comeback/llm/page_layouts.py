"""Render a known article in synthetic layouts so that a model does not overfit to one site.

Pages that can be labelled from their markup have clean HTML and often few templates. Each generated
component randomly uses semantic tags, class names or neither, and may use misleading names as real
sites do. Boilerplate is sampled from the article's own words, so vocabulary cannot leak the label.
"""

from __future__ import annotations

import random
from html import escape
from itertools import cycle, islice

# CSS class names for each page component.
_MENUS = ("menu", "navbar", "top-nav", "breadcrumbs")
_SIDEBARS = ("sidebar", "side-column", "widget-area", "related-posts", "trending-now")
_COMMENTS = ("comments", "comment-list", "discussion", "replies")
_FOOTERS = ("footer", "site-foot", "legal-links", "copyright")
_NOTICES = ("cookie-note", "consent", "popup")
_ADVERTS = ("ad", "advert-box", "promo", "newsletter")
_INSERTS = ("share-buttons", "social-row", "notice-bar", "related-links")
_STORIES = (
    "post",
    "entry-content",
    "post comments-closed",
    "story theme-social",
    "item share-on",
)
_WRAPPERS = (
    "page",
    "container",
    "wrap sidebar-left",
    "content-and-sidebar",
    "site nav-fixed",
)
_SECTIONS = (
    "part",
    "legal-history",
    "social-policy",
    "side-notes",
    "related-work",
    "share-prices",
)

# HTML templates for a line, extra templates for short lines, and line and word count limits.
_BLOCKS = ("<p>{}</p>",) * 5 + ("<div>{}</div>", "<div><p>{}</div>", "<ul><li>{}</ul>")
_SHORT_BLOCKS = (
    "<h3>{}</h3>",
    "<p><a href=/x>{}</a></p>",
    "<table><tr><td>{}</table>",
) * 2
_LINE_COUNTS = (1, 2, 5, 10, 20, 60)
_LINE_WORDS = ((None,), (1, 6, None, None))


def generate_page(article: str, seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text. Lines may be truncated, repeated or omitted."""
    generator = _LayoutGenerator(article, random.Random(f"{seed} {article}"))
    return generator.page(), "\n".join(generator.lines)


class _LayoutGenerator:
    def __init__(self, article: str, rng: random.Random) -> None:
        self._rng = rng
        lines = [line.split() for line in article.split("\n") if line.strip()] or [
            ["-"]
        ]
        self._words = [escape(word) for line in lines for word in line]
        selected_lines = islice(cycle(lines), rng.choice(_LINE_COUNTS))
        word_limits = rng.choice(_LINE_WORDS)
        self.lines = [
            " ".join(line[: rng.choice(word_limits)]) for line in selected_lines
        ]
        self._tag_chance, self._name_chance = rng.choice(
            [(0.9, 0.5), (0.3, 0.9), (0, 1), (0, 0)]
        )

    def page(self) -> str:
        first_line, *blocks = map(escape, self.lines)
        if self._rng.random() < 0.15:
            body = self._body([first_line, *blocks])
            return self._maybe(0.5, self._part("article", _STORIES, body)) or body
        heading_tag = self._rng.choice(["h1", "h1", "h2"])
        title = f"<{heading_tag}>{first_line}</{heading_tag}>"
        detached_title = self._maybe(0.25, title)
        article_html = self._part(
            "article", _STORIES, title.removeprefix(detached_title) + self._body(blocks)
        )
        sidebar = self._part(
            "aside", _SIDEBARS, self._maybe(0.6, self._prose(50)) + self._links()
        )
        columns = [
            article_html + self._maybe(0.5, self._comments()),
            self._maybe(0.6, sidebar),
        ]
        self._rng.shuffle(columns)
        main = self._part(
            "main",
            ("",),
            detached_title + self._part("div", _WRAPPERS, "".join(columns)),
        )
        header = self._maybe(0.3, self._named(_NOTICES, self._prose(60)))
        header += self._part("nav", _MENUS, self._links())
        copyright_notice = f"© {self._filler(12)}{self._maybe(0.5, self._links())}"
        footer = self._part("footer", _FOOTERS, copyright_notice)
        return self._part("div", _WRAPPERS, header + main + footer)

    def _body(self, blocks: list[str]) -> str:
        parts = []
        for block in blocks:
            section = self._maybe(
                0.15, self._part("section", _SECTIONS, f"<p>{block}</p>")
            )
            templates = _BLOCKS + _SHORT_BLOCKS * (len(block) < 50)
            parts.append(section or self._rng.choice(templates).format(block))
            advert = self._rng.choice([self._filler(50), self._prose(50)])
            parts.append(self._maybe(0.1, self._named(_ADVERTS, advert)))
            parts.append(self._maybe(0.05, self._named(_INSERTS, self._filler(12))))
            parts.append(self._maybe(0.05, self._named(_INSERTS, self._links())))
        return "".join(parts)

    def _named(self, class_names: tuple[str, ...], inner_html: str) -> str:
        return f'<div class="{self._rng.choice(class_names)}">{inner_html}</div>'

    def _comments(self) -> str:
        tag = self._maybe(self._tag_chance, "article") or "div"
        author = self._maybe(0.6, f"<p><a href=/>{self._filler(3)}</a></p>")
        count = self._rng.choice([2, 3, 5, 25])
        entries = "".join(
            f"<{tag}>{author}{self._prose(60)}</{tag}>" for _ in range(count)
        )
        if not author:
            return self._named(_COMMENTS, entries)
        return self._part("section", _COMMENTS, entries)

    def _part(self, tag: str, class_names: tuple[str, ...], inner_html: str) -> str:
        tag = self._maybe(self._tag_chance, tag) or "div"
        class_name = self._maybe(self._name_chance, self._rng.choice(class_names))
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self) -> str:
        count = self._rng.randint(2, 6)
        return f"<ul>{''.join(f'<li><a href=/x>{self._filler(4)}</a>' for _ in range(count))}</ul>"

    def _prose(self, max_words: int) -> str:
        return f"<p>{self._filler(max_words)}</p>"

    def _filler(self, max_words: int) -> str:
        return " ".join(
            self._rng.choices(self._words, k=self._rng.randint(2, max_words))
        )

    def _maybe(self, probability: float, text: str) -> str:
        return text if self._rng.random() < probability else ""
