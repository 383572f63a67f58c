"""Generate synthetic web pages with known main text to train a block labeller without labelled data.

Each page surrounds an article with typical site boilerplate. Pages use semantic elements,
descriptive class names, both or neither, so the labeller also learns from structure and position.
"""

import random
import string
from collections.abc import Callable

# Semantic elements and common CSS class names for each page component.
_MARKUP = {
    "frame": (
        "div",
        "container wrapper page row col layout site inner grid content main",
    ),
    "article": (
        "article main",
        "article post entry story content main article-body post-content",
    ),
    "section": (
        "section div",
        "entry-content text body section prose story-body rich-text",
    ),
    "header": (
        "header",
        "header masthead site-header top topbar banner head branding logo",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs pagination pager tags",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget aside rail complementary related popular trending",
    ),
    "share": (
        "aside nav",
        "share social sharing related-posts recommended more tools toolbar",
    ),
    "advert": (
        "aside div",
        "ad ads advert advertisement ad-slot sponsor sponsored promo banner",
    ),
    "notice": (
        "dialog div",
        "cookie cookies consent notice alert dialog modal gdpr disclaimer",
    ),
    "form": (
        "form",
        "form newsletter subscribe signup login search comment-form contact",
    ),
    "byline": (
        "footer address",
        "byline meta author date dateline post-meta author-bio",
    ),
    "comments": (
        "section div",
        "comments comment-list discussion replies responses feedback",
    ),
    "comment": (
        "article li",
        "comment comment-body reply response comment-text user-comment",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}
# Boilerplate phrases by page component.
_PHRASES = {
    "advert": ("Advertisement", "Sponsored content", "Buy now and save 20%"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Sign in",
        "Leave a reply",
        "Your email address",
    ),
    "sidebar": ("Related articles", "Most popular", "About us"),
    "comments": ("Comments", "12 comments", "Join the discussion"),
    "footer": (
        "© 2020 All rights reserved.",
        "Privacy policy | Terms of use",
        "© example.org",
    ),
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return (HTML, main text) pairs, deterministic for a given seed."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    vocabulary = [
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(5000)
    ]
    return [_PageGenerator(rng, vocabulary).page() for _ in range(count)]


class _PageGenerator:
    """Generates a single page with a randomly chosen markup style."""

    def __init__(self, source: random.Random, vocabulary: list[str]) -> None:
        self._random, self._main = source, []
        self._words = source.sample(vocabulary, source.choice((8, 50, 500)))
        self._semantic, self._named = source.choice(
            ((0.9, 0.2), (0.7, 0.9), (0, 1), (0, 0))
        )
        self._busyness = source.uniform(0.1, 0.7)
        self._stops = source.choice((".", ".", ".", ".!?", " |*"))
        self._paragraph = source.choice(
            ("<p>{}</p>",) * 5 + ("<p>{}", "<div>{}</div>", "{}<br>")
        )

    def page(self) -> tuple[str, str]:
        """Return the page's HTML and its main text."""
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        after_article = self._some(
            self._share, self._advert, self._comments, self._form, self._sidebar
        )
        middle = self._rarely(self._sidebar) + self._frame(
            self._article() + after_article
        )
        bottom = self._some(
            self._sidebar, self._menu, self._footer, self._footer, self._notice
        )
        rows = (top + self._rarely(self._form), self._frame(middle), bottom)
        body = self._frame("".join(rows))
        if self._chance(0.08):
            body = f"<table><tr><td>{'</td></tr><tr><td>'.join(rows)}</td></tr></table>"
        return f"<html><body>{body}</body></html>", "\n".join(self._main)

    def _article(self) -> str:
        if self._chance(0.03):
            return ""
        title = self._say("<h1>{}</h1>", 12) if self._chance(0.8) else ""
        title += self._rarely(self._byline)
        if self._semantic and self._chance(0.2):
            title = f"<header>{title}</header>"
        sections = [
            self._section() for _ in range(self._random.choice((1, 1, 1, 2, 3)))
        ]
        footer = self._rarely(self._share, self._byline, self._comments)
        return self._part("article", title + "".join(sections) + footer)

    def _section(self) -> str:
        blocks = []
        for _ in range(self._random.choice((1, 2, 3, 5, 8, 20))):
            blocks.append(
                self._say(self._paragraph, self._random.choice((3, 20, 80, 80, 200)))
            )
            if self._chance(0.15):
                blocks.append(self._figure())
            if (self._semantic or self._named) and self._chance(0.25):
                blocks.append(
                    self._rarely(self._advert, self._advert, self._form, self._sidebar)
                )
            elif self._chance(0.2):
                blocks.append(self._rarely(self._share))
        return (
            self._part("section", "".join(blocks))
            if self._chance(0.4)
            else "".join(blocks)
        )

    def _figure(self) -> str:
        """Generate a non-paragraph article element, such as a heading, quote, list or table."""
        outer, inner, max_items, max_words = self._random.choice(
            (
                ("{}", "<h2>{}</h2>", 1, 8),
                ("{}", "<h3>{}</h3>", 1, 8),
                ("{}", "<h4>{}</h4>", 1, 8),
                ("{}", "<pre>{}</pre>", 1, 40),
                ("{}", "<blockquote>{}</blockquote>", 1, 60),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 60),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, 15),
                ("<ul>{}</ul>", "<li>{}</li>", 5, 25),
                ("<ol>{}</ol>", "<li>{}</li>", 5, 10),
                ("<dl>{}</dl>", "<dd>{}</dd>", 3, 20),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 6, 5),
            )
        )
        items = (
            self._say(inner, max_words)
            for _ in range(self._random.randint(1, max_items))
        )
        return outer.format("".join(items))

    def _header(self) -> str:
        tag = self._random.choice(("h1", "div", "p"))
        site_name = (
            f"<{tag}>{self._link(4) if self._chance(0.5) else self._text(4)}</{tag}>"
        )
        extras = self._some(self._menu, lambda: self._lines("header", 12))
        return self._part("header", site_name + extras)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _share(self) -> str:
        return self._part(
            "share", self._some(lambda: self._heading("sidebar")) + self._links(8)
        )

    def _sidebar(self) -> str:
        heading = self._some(lambda: self._heading("sidebar"))
        about = self._some(lambda: self._lines("sidebar", 60))
        links = self._links(10) if not about or self._chance(0.6) else ""
        return self._part("sidebar", heading + about + links)

    def _advert(self) -> str:
        content = self._link(12) if self._chance(0.3) else self._lines("advert", 30)
        return self._part("advert", content)

    def _notice(self) -> str:
        return self._part(
            "notice", self._lines("notice", 40) + self._some(lambda: self._link(2))
        )

    def _form(self) -> str:
        label = self._some(lambda: f"<label>{self._text(3)}</label><input>")
        heading = self._some(lambda: self._heading("form"))
        return self._part("form", heading + self._lines("form", 25) + label)

    def _byline(self) -> str:
        return self._part("byline", f"{self._text(3)} {self._link(2)}")

    def _comments(self) -> str:
        thread = self._some(lambda: self._heading("comments"))
        show_author = not (self._semantic or self._named) or self._chance(0.6)
        for _ in range(self._random.choice((1, 2, 3, 6))):
            author = self._link(2) if self._chance(0.5) else self._text(2)
            comment = f"<div>{author}</div>" * show_author + self._lines("comment", 90)
            thread += (
                self._part("comment", comment)
                if show_author or self._chance(0.7)
                else comment
            )
        return self._part("comments", thread)

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(lambda: self._links(2)) + self._lines("footer", 30)
        )

    def _frame(self, content: str) -> str:
        if self._chance(0.05):
            return f"<table><tr><td>{content}</td></tr></table>"
        if self._chance(0.2 * self._semantic):
            return f"<main>{content}</main>"
        return self._part("frame", content) if self._chance(0.4) else content

    def _part(self, kind: str, content: str) -> str:
        """Wrap content in the page's markup style. Semantic pages always give generic tags a class."""
        tags, class_names = (choices.split() for choices in _MARKUP[kind])
        tag = self._random.choice(tags) if self._chance(self._semantic) else "div"
        if self._chance(self._named) or self._semantic and tag in ("div", "section"):
            return (
                f'<{tag} class="{self._random.choice(class_names)}">{content}</{tag}>'
            )
        return f"<{tag}>{content}</{tag}>"

    def _say(self, template: str, max_words: int) -> str:
        """Generate and record a block of main text, occasionally with an inline link."""
        text = self._text(
            max_words, self._stops if max_words > 12 or self._chance(0.5) else " "
        )
        self._main.append(text)
        words = text.split()
        if len(words) > 6 and self._chance(0.15):
            words[1:3] = ['<a href="/">', *words[1:3], "</a>"]
        return template.format(" ".join(words))

    def _heading(self, kind: str) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{self._phrase(kind, 3)}</h{level}>"

    def _lines(self, kind: str, max_words: int) -> str:
        if self._chance(0.4):
            return self._phrase(kind, max_words) + "<br>"
        count = self._random.choice((1, 1, 1, 2, 3))
        return "".join(f"<p>{self._phrase(kind, max_words)}</p>" for _ in range(count))

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(1, 7))]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(max_words, "   .")}</a>'

    def _phrase(self, kind: str, max_words: int) -> str:
        use_stock_phrase = kind in _PHRASES and self._chance(0.3)
        return (
            self._random.choice(_PHRASES[kind])
            if use_stock_phrase
            else self._text(max_words, ".. ")
        )

    def _text(self, max_words: int, terminators: str = " ") -> str:
        words = self._random.choices(self._words, k=self._random.randint(1, max_words))
        # Labels identify main blocks by their text, so add a random number to reduce collisions.
        suffix = f"{self._random.randrange(1000)}{self._random.choice(terminators)}"
        return " ".join(words) + suffix.strip()

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(self._busyness))

    def _rarely(self, *builders: Callable[[], str]) -> str:
        return "".join(
            build() for build in builders if self._chance(self._busyness / 3)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
