"""Synthetic labelled pages for training the extractor on common layouts when no labelled pages are available.

Each page is randomly assembled from an article and the boilerplate that sites place around and inside it. Page
regions are marked with semantic tags or descriptive class and id names, or are left unmarked.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from hazardloom.llm.dom import CUE_WORDS, TOPIC_WORDS
from hazardloom.llm.filler import random_phrase, random_sentence, random_word

_SEMANTIC_TAGS = {
    "menu": "nav",
    "banner": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def _render_element(tag: str, inner_html: str, attributes: str = "") -> str:
    return f"<{tag}{attributes}>{inner_html}</{tag}>"


class _PageGenerator:
    def __init__(self, draw: random.Random) -> None:
        self._draw = draw
        self._style = draw.choice(
            ("semantic", "semantic", "named", "named", "unmarked")
        )
        # Boilerplate around an article with a headline may get generic names. Inside the article it is always marked.
        self._has_article = draw.random() < 0.96
        self._has_headline = draw.random() < 0.88
        self._vagueness = draw.choice((0.0, 0.2, 0.6)) if self._has_headline else 0.0
        self._must_tell = not self._has_article
        self._headline_tag = draw.choice(("h1", "h1", "h1", "h2"))
        self.blocks: list[str] = []

    def _maybe(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self._draw.random() < probability else ""

    def _several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _label(self, max_words: int = 3) -> str:
        return random_phrase(self._draw, self._draw.randint(1, max_words))

    def _prose(self, max_sentences: int) -> str:
        return self._several(
            1,
            max_sentences,
            lambda: random_sentence(self._draw, self._draw.randint(2, 16)) + " ",
        ).strip()

    def _link(self, max_words: int = 2) -> str:
        return _render_element("a", self._label(max_words), ' href="/"')

    def _links(self, max_words: int = 2) -> str:
        if self._draw.random() < 0.65:
            return _render_element(
                "ul",
                self._several(
                    2, 7, lambda: _render_element("li", self._link(max_words))
                ),
            )
        return self._draw.choice((" ", " | ")).join(
            self._link(max_words) for _ in range(self._draw.randint(2, 7))
        )

    def _note(self, max_sentences: int = 2) -> str:
        text = self._prose(max_sentences) + self._maybe(0.3, lambda: " " + self._link())
        return self._draw.choice((text, _render_element("p", text)))

    def _heading(self) -> str:
        return _render_element(self._draw.choice(("h2", "h3", "h4")), self._label())

    def _box(self, role: str, inner_html: str) -> str:
        is_unmarked = self._style == "unmarked" or (
            role != "content" and self._draw.random() < self._vagueness
        )
        if is_unmarked and (role == "content" or not self._must_tell):
            return _render_element(
                "div", inner_html, f' class="x{self._draw.randrange(99)}"'
            )
        if (
            self._style == "semantic"
            and role in _SEMANTIC_TAGS
            and self._draw.random() < 0.85
        ):
            return _render_element(_SEMANTIC_TAGS[role], inner_html)
        name = self._draw.choice(CUE_WORDS[role].split()) + self._draw.choice(
            ("", "", "", "-box", "-content", "-text")
        )
        tag, attribute = self._draw.choice(
            (("div", "class"), ("div", "class"), ("section", "class"), ("div", "id"))
        )
        # Force div/class: a prose-only container with a topic name is otherwise identical to an article section.
        if (
            self._must_tell
            and name.split("-")[0] in TOPIC_WORDS
            and "<li>" not in inner_html
        ):
            tag, attribute = "div", "class"
        return _render_element(tag, inner_html, f' {attribute}="{name}"')

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _banner(self) -> str:
        tag = self._draw.choice(
            ("div", "div", "p", "h1")
            if self._headline_tag == "h1"
            else ("div", "h1", "h1", "h1")
        )
        logo = _render_element(tag, self._draw.choice((self._link, self._label))())
        return self._box(
            "banner",
            logo
            + self._maybe(0.4, lambda: self._note(1))
            + self._maybe(0.6, self._menu),
        )

    def _advert(self) -> str:
        if self._draw.random() < 0.15:
            return (
                _render_element(
                    self._draw.choice(("p", "span")), self._prose(2), ' class="ad"'
                )
                + "<hr>"
            )
        return self._box("advert", self._draw.choice((self._note(3), self._link(8))))

    def _notice(self) -> str:
        return self._box("notice", self._note(4))

    def _form(self) -> str:
        fields = _render_element("label", self._label()) + "<input><button>Go</button>"
        return self._box(
            "form",
            self._maybe(0.4, self._heading) + self._maybe(0.6, self._note) + fields,
        )

    def _teaser(self) -> str:
        tag = (
            "article"
            if self._style == "semantic" and self._draw.random() < 0.4
            else "div"
        )
        return _render_element(
            tag, _render_element("h3", self._link(7)) + self._note(1)
        )

    def _sidebar(self) -> str:
        generators = (
            lambda: self._links(7),
            lambda: self._note(5),
            lambda: self._several(1, 3, self._teaser),
            self._advert,
        )
        return self._box(
            "sidebar",
            self._several(
                1,
                3,
                lambda: self._maybe(0.6, self._heading)
                + self._draw.choice(generators)(),
            ),
        )

    def _comment(self) -> str:
        author = _render_element(
            self._draw.choice(("div", "b", "h4")),
            self._draw.choice((self._link, self._label))(),
        )
        text = self._several(1, 2, lambda: _render_element("p", self._prose(5)))
        inner_html = self._maybe(0.7, lambda: author) + self._draw.choice(
            (text, _render_element("div", text, ' class="content"'))
        )
        return self._draw.choice(
            (
                self._box("comment", inner_html),
                _render_element("div", inner_html),
                _render_element("article", inner_html),
                inner_html,
            )
        )

    def _comments(self) -> str:
        inner_html = (
            self._maybe(0.7, self._heading)
            + self._several(1, 6, self._comment)
            + self._maybe(0.3, self._form)
        )
        return self._box("comment", inner_html)

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._maybe(0.5, self._links)
            + self._draw.choice((self._note(3), f"© {self._label(9)}")),
        )

    def _insert(self) -> str:
        """Render a boilerplate element that interrupts or follows the article."""
        generators = (
            self._advert,
            self._form,
            lambda: self._box("social", self._links()),
            lambda: self._box("sidebar", self._heading() + self._links(7)),
            lambda: self._box(
                self._draw.choice(("sidebar", "notice", "footer")), self._note(3)
            ),
        )
        return self._draw.choice(generators)()

    def _kept(self, tag: str, text: str) -> str:
        """Record ``text`` as main content and render it, sometimes with an inline link, emphasis or advert."""
        self.blocks.append(text)
        words = text.split()
        if len(words) > 3 and self._draw.random() < 0.35:
            start = self._draw.randrange(len(words))
            markup_slice = slice(start, start + self._draw.randint(1, len(words) // 2))
            words[markup_slice] = [
                _render_element(
                    self._draw.choice(("a", "a", "em")), " ".join(words[markup_slice])
                )
            ]
        elif len(words) > 3 and self._draw.random() < 0.04:
            name = self._draw.choice(CUE_WORDS["advert"].split())
            advert = _render_element(
                "span",
                self._draw.choice((self._prose(2), self._link(5))) + "!",
                f' class="{name}"',
            )
            words.insert(self._draw.randint(0, len(words)), advert)
        return (
            _render_element(tag, " ".join(words))
            if tag
            else " ".join(words) + "<br><br>"
        )

    def _feature(self) -> str:
        def render_row() -> str:
            return _render_element(
                "tr",
                self._several(
                    2,
                    3,
                    lambda: self._kept(
                        "td", f"{self._label()} {random_word(self._draw)}s"
                    ),
                ),
            )

        def render_list_item() -> str:
            return self._kept(
                "li", self._draw.choice((f"{self._label(6)}s", self._prose(1)))
            )

        generators = (
            lambda: self._kept(self._draw.choice(("h2", "h3")), f"{self._label(6)}s"),
            lambda: _render_element(
                self._draw.choice(("ul", "ol")), self._several(2, 5, render_list_item)
            ),
            lambda: _render_element(
                "blockquote", self._kept(self._draw.choice(("p", "")), self._prose(2))
            ),
            lambda: _render_element(
                "figure", "<img>" + self._kept("figcaption", self._prose(1))
            ),
            lambda: _render_element("table", self._several(1, 3, render_row)),
            lambda: self._kept(
                self._draw.choice(("pre", "p", "p")),
                f"{self._label(self._draw.choice((2, 12, 60)))}s",
            ),
        )
        return self._draw.choice(generators)()

    def _linked_paragraph(self) -> str:
        self.blocks.append(self._draw.choice((self._prose(2), f"{self._label(12)}s")))
        return _render_element("p", _render_element("a", self.blocks[-1], ' href="/"'))

    def _section(self, tag: str) -> str:
        """Render an article section named after its topic, so its id or class may resemble a boilerplate name."""
        topic = self._draw.choice(
            (random_word(self._draw), *[self._draw.choice(sorted(TOPIC_WORDS))] * 3)
        )
        name = topic + self._maybe(0.5, lambda: f"-{random_word(self._draw)}")
        inner_html = self._maybe(
            0.8, lambda: self._kept("h2", f"{self._label()}s")
        ) + self._passage(tag, 3)
        markup_options = (
            ("section", "id"),
            ("section", "id"),
            ("section", "class"),
            ("div", "id"),
        )
        element, attribute = self._draw.choice(markup_options)
        return _render_element(element, inner_html, f' {attribute}="{name}"')

    def _unnamed_comments(self) -> str:
        """Render comments under a class name that matches no cue word, as on a page in another language."""
        render_comment = self._draw.choice(
            (
                lambda: _render_element("p", self._prose(3)),
                lambda: self._comment().replace("class", "lang"),
            )
        )
        inner_html = self._maybe(0.5, self._heading) + self._several(
            1, 4, render_comment
        )
        return _render_element(
            "div", inner_html, f' class="{random_word(self._draw)}x"'
        )

    def _passage(self, tag: str, max_paragraphs: int) -> str:
        wrappers = self._draw.choice(
            ((),) * 9 + (("div",), ("div", "div"), ("div", "section"))
        )

        def render_paragraph() -> str:
            prose = self._prose(self._draw.choice((1, 1, 3, 3, 7, 7, 40)))
            html = self._kept(
                tag, prose if self._draw.random() < 0.85 else f"{prose[:-1]}s"
            )
            for wrapper in wrappers:
                html = _render_element(wrapper, html)
            html += self._maybe(
                0.06 * (tag == "p" and not wrappers), self._linked_paragraph
            )
            return (
                html + self._maybe(0.25, self._feature) + self._maybe(0.1, self._insert)
            )

        return self._maybe(0.15, self._feature) + self._several(
            1, max_paragraphs, render_paragraph
        )

    def _article(self) -> str:
        self._must_tell = True
        header = self._maybe(
            self._has_headline,
            lambda: self._kept(self._headline_tag, f"{self._label(10)}s"),
        )
        header += self._maybe(0.2, lambda: self._kept("p", self._prose(1)))
        header = self._draw.choice(
            (
                header,
                header,
                header,
                self._box("banner" if "<h1" in header else "content", header),
            )
        )
        tag = self._draw.choice(("p",) * 8 + ("div", ""))
        max_paragraphs = self._draw.choice((1, 3, 6, 14))
        if self._draw.random() < 0.2:
            body = self._several(
                2,
                4,
                lambda: _render_element(
                    self._draw.choice(("section", "div")), self._passage(tag, 3)
                ),
            )
        elif self._draw.random() < 0.25:
            body = self._maybe(0.7, lambda: self._passage(tag, 3)) + self._several(
                1, 3, lambda: self._section(tag)
            )
        else:
            body = self._passage(tag, max_paragraphs)
            body += self._maybe(0.3 * body.endswith("</p>"), self._unnamed_comments)
        inner_html = (
            header
            + self._draw.choice((body, body, self._box("content", body)))
            + self._maybe(0.12, self._comments)
        )
        self._must_tell = not self._has_headline
        if self._style == "semantic":
            name = self._draw.choice(
                (
                    "",
                    "",
                    "",
                    "",
                    "post",
                    *(("has-comments", "tags") if "<h1" in header else ()),
                )
            )
            return _render_element(
                self._draw.choice(("article", "article", "article", "main")),
                inner_html,
                f' class="{name}"',
            )
        return (
            self._box("content", inner_html)
            if self._draw.random() < 0.8
            else _render_element("div", inner_html)
        )

    def _wrapped(self, inner_html: str) -> str:
        """Nest the HTML in layout wrappers, some named after the boilerplate they contain alongside the article."""
        class_names = (
            "row",
            "wrapper",
            "content",
            *(("has-sidebar", "with-ads", "form") if "<h1" in inner_html else ()),
        )
        for _ in range(self._draw.choice((0, 0, 0, 1, 1, 3))):
            inner_html = _render_element(
                "div", inner_html, f' class="{self._draw.choice(class_names)}"'
            )
        return inner_html

    def page(self) -> str:
        if self._draw.random() < 0.1:
            self._must_tell = True
            header = self._maybe(0.5, self._menu) + self._maybe(
                0.6, lambda: self._kept("h1", f"{self._label(9)}s")
            )
            return (
                header
                + self._passage(self._draw.choice(("p", "p", "")), 5)
                + self._maybe(0.5, self._footer)
            )
        top = [
            self._maybe(*part)
            for part in (
                (0.3, self._notice),
                (0.6, self._banner),
                (0.7, self._menu),
                (0.35, self._advert),
            )
        ]
        self._draw.shuffle(top)
        article = self._article() if self._has_article else ""
        main_column = self._wrapped(
            article + self._maybe(0.3, self._insert) + self._maybe(0.4, self._comments)
        )
        if self._style == "semantic" and self._draw.random() < 0.4:
            main_column = _render_element("main", main_column)
        columns = [
            self._maybe(0.2, self._sidebar),
            main_column,
            self._maybe(0.45, self._sidebar),
        ]
        if self._style != "semantic" and self._draw.random() < 0.15:
            columns = [
                _render_element(
                    "table",
                    _render_element(
                        "tr",
                        "".join(_render_element("td", column) for column in columns),
                    ),
                )
            ]
        bottom = (
            self._maybe(0.15, self._form)
            + self._maybe(0.85, self._footer)
            + self._maybe(0.15, self._notice)
        )
        return self._wrapped("".join(top) + self._wrapped("".join(columns)) + bottom)


def generate_training_pages(n: int = 1200, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``n`` synthetic ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    generators = (_PageGenerator(rng) for _ in range(n))
    return [
        (generator.page(), "\n\n".join(generator.blocks)) for generator in generators
    ]
