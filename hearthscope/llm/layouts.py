"""Data augmentation for the block labeller: render sampled text in many synthetic page layouts.

A sample covers only a few site templates, so a model trained on it alone would overfit. Here the same text fills both
the article and the surrounding boilerplate, which is identified by tags, class names, or only its links and wording.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Sequence

from hearthscope.llm.html_blocks import PART_NAMES, Block, extract_leaf_blocks

# A private-use character that marks main text so the label survives parsing.
_MAIN_TEXT_MARKER = "\ue000"
# Common boilerplate phrases for each page part.
_BOILERPLATE_PHRASES = {
    "menu": "Home|News|About us|Contact|Products|Blog|Sign in|Help|Next page|Previous|Skip to content|Read more",
    "footer": "© 2020 All rights reserved.|Copyright © All rights reserved|Privacy policy · Terms of use|Powered by",
    "notice": "We use cookies to improve your experience.|This site uses cookies. By continuing you accept them.",
    "advert": "Advertisement|Sponsored|Buy now and save!",
    "form": "Subscribe to our newsletter|Your email address|Sign up|Search|Submit|Log in",
    "comments": "Comments|Leave a reply|Reply|Add a comment",
    "sidebar": "Related articles|Most popular|You may also like|Recent posts",
    "sharing": "Share this|Share|Follow us|Print|Email",
}
_NESTED_TAGS = (
    "ul>li ol>li table>td table>th dl>dd dl>dt blockquote>p figure>figcaption"
)
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class SyntheticPageGenerator:
    """Generates labelled pages from `texts`, adding random words if there are too few texts."""

    def __init__(self, texts: Sequence[str], seed: int) -> None:
        self._random = random.Random(seed)
        self._prose = [
            words
            for text in texts
            if (words := text.replace(_MAIN_TEXT_MARKER, " ").split(maxsplit=120)[:120])
        ]
        while len(self._prose) < 200:
            self._prose.append([self._made_up_word() for _ in range(60)])

    def labelled_page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their labels (True for main text)."""
        before = self._some(
            {
                "notice": 0.3,
                "header": 0.6,
                "menu": 0.7,
                "form": 0.15,
                "advert": 0.4,
                "sidebar": 0.2,
            }
        )
        after = self._some(
            {
                "sharing": 0.2,
                "comments": 0.4,
                "sidebar": 0.5,
                "advert": 0.3,
                "form": 0.2,
                "menu": 0.2,
            }
        )
        footer = self._some({"footer": 0.85}) + self._some({"notice": 0.2})
        tag = self._pick("article article article main div div section")
        article = self._article(tag) if self._chance(0.96) else ""
        # Unmarked text outside an explicit article or main element is boilerplate, identifiable only from context.
        if article and tag in ("article", "main"):
            distractors = [
                self._element("div", self._passage()) * self._chance(0.2)
                for _ in range(3)
            ]
            article = distractors[0] + article + distractors[1]
            after = after + distractors[2]
        page = self._wrapped(before + self._wrapped(article + after) + footer)
        if self._chance(0.1):
            page = self._random.choice(
                [
                    article,
                    self._passage(_MAIN_TEXT_MARKER),
                    f"<p>{_MAIN_TEXT_MARKER}{self._text(3, 20)}",
                ]
            )
        elif self._chance(0.07):
            page = self._element("form", page)
        blocks = extract_leaf_blocks(page)
        labels = [_MAIN_TEXT_MARKER in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, options: str, separator: str | None = None) -> str:
        return self._random.choice(options.split(separator))

    def _made_up_word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(4, 8))
        )

    def _text(self, *max_lengths: int) -> str:
        words = self._random.choice(self._prose)[
            : self._random.randint(1, self._random.choice(max_lengths))
        ]
        return html.escape(" ".join(words).rstrip(".") or "…") + "." * self._chance(
            0.7 if len(words) > 6 else 0.3
        )

    def _element(self, tag: str, inner_html: str, part: str | None = None) -> str:
        classes = [
            self._made_up_word() for _ in range(self._random.choice((0, 0, 1, 2)))
        ]
        classes += [self._pick(PART_NAMES[part])] if part else []
        return (
            f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'
            if classes
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.05):
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        return (
            self._element("div", inner_html, "content" if self._chance(0.3) else None)
            if self._chance(0.4)
            else inner_html
        )

    def _links(self, part: str) -> str:
        def make_link_text() -> str:
            return (
                self._pick(
                    _BOILERPLATE_PHRASES.get(part, _BOILERPLATE_PHRASES["menu"]), "|"
                )
                if self._chance(0.3)
                else self._text(2, 3, 9)
            )

        links = [
            f'<a href="/">{make_link_text()}</a>'
            for _ in range(self._random.randint(2, 5))
        ]
        if self._chance(0.35):
            return self._element(
                self._pick("div p"), self._random.choice((" ", " | ")).join(links)
            )
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _passage(self, marker: str = "") -> str:
        """Generate a paragraph, heading, list, table or quotation."""
        if self._chance(0.15):
            outer_tag, item_tag = self._pick(_NESTED_TAGS).split(">")
            items = (
                f"<{item_tag}>{marker}{self._text(3, 12, 40)}</{item_tag}>"
                for _ in range(self._random.randint(1, 4))
            )
            return self._element(outer_tag, "".join(items))
        if self._chance(0.15):
            return self._element(
                self._pick("h2 h2 h3 h4 h5 h6"), marker + self._text(8)
            )
        text = marker + self._text(4, 25, 120, 120)
        if self._chance(0.2):
            text += (
                f' <a href="/">{self._text(4)}</a> {self._text(20)} {self._text(20)}'
            )
        elif self._chance(0.04):
            return f'<p><a href="/">{text}</a></p>'
        return self._element(self._pick("p p p p p p p div div blockquote pre"), text)

    def _part(self, part: str) -> str:
        """Generate the HTML for one boilerplate part of the page."""
        phrase = self._pick(
            _BOILERPLATE_PHRASES.get(part, _BOILERPLATE_PHRASES["menu"]), "|"
        )
        if self._chance(0.2) and part in ("menu", "sidebar", "footer", "notice"):
            phrase_html = self._element(
                self._pick("p div"), f"{phrase} {self._text(2)}"
            ) * (part in ("footer", "notice"))
            return self._element(
                "div",
                phrase_html
                + self._links(part) * (not phrase_html or self._chance(0.5)),
            )
        if part == "form":
            inner_html = "".join(
                self._element(tag, self._text(5))
                for tag in ("label", "option", "button")
            )
            inner_html = self._random.choice(
                [inner_html, self._passage() + inner_html, self._passage()]
            )
        elif part in ("menu", "sharing") and self._chance(0.85):
            inner_html = self._links(part)
        elif self._chance(0.35):
            inner_html = phrase if self._chance(0.3) else self._text(6, 25, 60)
        else:
            heading = self._element(
                "h1" if part == "header" else self._pick("h2 h3 h4 p"), self._text(4)
            )
            entries = [self._passage() for _ in range(self._random.randint(1, 3))]
            if part in ("comments", "sidebar") and self._chance(0.5):
                tag = self._pick("article div li")
                entry_part = self._random.choice((part, part, "content", None))
                entries = [self._element(tag, entry, entry_part) for entry in entries]
            inner_html = (
                heading * self._chance(0.5)
                + "".join(entries)
                + self._links(part) * self._chance(0.25)
            )
        if part in _SEMANTIC_TAGS and self._chance(0.6):
            return self._element(_SEMANTIC_TAGS[part], inner_html)
        return self._element(
            self._pick("div div section aside" if "<" in inner_html else "div div p"),
            inner_html,
            part,
        )

    def _some(self, probabilities: dict[str, float]) -> str:
        parts = [
            self._part(part)
            for part, probability in probabilities.items()
            if self._chance(probability)
        ]
        if self._chance(0.4):
            self._random.shuffle(parts)
        return "".join(parts)

    def _article(self, tag: str) -> str:
        insert_probabilities = dict.fromkeys(
            ("advert", "sidebar", "sharing", "form", "notice", "menu"), 0.025
        )
        n_passages = self._random.randint(1, self._random.choice((2, 6, 12, 30)))
        body = "".join(
            self._passage(_MAIN_TEXT_MARKER) + self._some(insert_probabilities)
            for _ in range(n_passages)
        )
        if self._chance(0.1):
            body = _MAIN_TEXT_MARKER + self._text(25, 120) + body * self._chance(0.6)
        if self._chance(0.35):
            body = self._element(
                self._pick("div section"),
                body,
                "content" if self._chance(0.6) else None,
            )
        headline = self._element(
            self._pick("h1 h1 h1 h2"), _MAIN_TEXT_MARKER + self._text(12)
        ) * self._chance(0.85)
        if tag in ("article", "main") and self._chance(0.3):
            headline = self._element("header", headline)
        footer = self._some(
            {"sharing": 0.15, "footer": 0.1, "comments": 0.15, "form": 0.08}
        )
        article = self._element(
            tag, headline + body + footer, "content" if self._chance(0.5) else None
        )
        if tag == "article" and self._chance(0.3):
            after = self._some({"comments": 0.4, "form": 0.2})
            article = self._element("main", self._some({"menu": 0.2}) + article + after)
        # Wrapper elements are often named after the boilerplate next to the article, such as a sidebar.
        if tag in ("article", "main") and n_passages > 3 and self._chance(0.15):
            article = self._element(
                "div", article, self._pick("sidebar advert menu header")
            )
        return article
