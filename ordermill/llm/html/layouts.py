"""Synthetic pages in common layouts, for training the extractor when no labelled data is available.

Each page is an article surrounded by menus, notices, adverts, forms, sidebars and reader comments.
Its components use semantic elements, descriptive class names or no markup hints at all. The text
is random filler, since the model uses only structural features.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.core.tasks import Columns, map_partitions

# Maps each page component to its semantic element and common class names.
_MARKUP = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu navbar main-nav breadcrumbs pagination tags"),
    "footer": ("footer", "footer site-footer copyright"),
    "side": ("aside", "sidebar widget related-posts rail trending"),
    "notice": ("div", "cookie-banner consent notice alert modal"),
    "advert": ("div", "ad ad-slot advertisement sponsored promo share"),
    "form": ("form", "newsletter subscribe search-form login"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment comment-body reply item"),
    "main": ("main", "main content main-content column"),
    "article": ("article", "article post story entry content"),
    "title": ("header", "entry-header title headline"),
    "body": ("div", "article-body entry-content post-text prose"),
    "section": ("section", "section block part"),
    "wrapper": ("div", "page container wrapper row has-sidebar site"),
}


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 3_000) -> DataFrame:
    """Generate ``num_pages`` deterministic rows of ``html`` and its ``main_text``."""

    def generate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pages = [compose_page(seed) for seed in batch["id"].to_pylist()]
            yield {
                "html": [html for html, _ in pages],
                "main_text": [text for _, text in pages],
            }

    return map_partitions(
        spark.range(num_pages), generate_partition, "html string, main_text string"
    )


def compose_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.blocks)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.blocks: list[str] = []
        self._rng = random.Random(seed)
        self._semantic, self._named = (self._rng.choice([0, 0.6, 1]) for _ in range(2))
        self._paragraph_tag = "div" if self._chance(0.15) else "p"

    def page(self) -> str:
        title = self._words(2, 14)
        before = self._some(0.25, self._menu, self._advert, self._notice)
        article = self._article(title) if self._chance(0.97) else ""
        comment_builders = [self._comments] if article else []
        after = self._some(
            0.35, self._advert, self._side, self._form, self._menu, *comment_builders
        )
        columns = [
            self._maybe("main", before + article + after),
            self._some(0.55, self._side),
        ]
        self._rng.shuffle(columns)
        if self._chance(0.12):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            middle = self._maybe("wrapper", "".join(columns))
        top = self._some(0.7, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(0.15, self._comments, self._form, self._advert)
        bottom += self._some(0.85, self._footer) + self._some(0.2, self._notice)
        body = (
            article
            if self._chance(0.04)
            else self._maybe("wrapper", top + middle + bottom)
        )
        body = f"<form>{body}</form>" if self._chance(0.03) else body
        page_title = self._rng.choice(
            [title, f"{title} | {self._words(1, 3)}", self._words(1, 4)]
        )
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )

    def _article(self, title: str) -> str:
        headline = ""
        if self._chance(0.85):
            headline = self._content("h1" if self._chance(0.85) else "h2", title)
            headline = self._maybe("title", headline, 0.25)
        if self._chance(0.15):
            sections = range(self._count(2, 5))
            body = "".join(self._part("section", self._passage(5)) for _ in sections)
        elif self._chance(0.08):
            self.blocks += (
                untagged_blocks := [
                    self._words(8, 150) for _ in range(self._count(1, 9))
                ]
            )
            body = self._part("body", "<br><br>".join(untagged_blocks))
        else:
            body = self._passage(24)
        boilerplate = self._some(0.1, self._menu, self._form, self._comments)
        boilerplate += self._some(
            0.08, lambda: self._part("footer", self._filler(), hinted=True)
        )
        return self._maybe(
            "article", headline + self._maybe("body", body, 0.4) + boilerplate, 0.93
        )

    def _passage(self, max_blocks: int) -> str:
        return "".join(self._block() for _ in range(self._count(1, max_blocks)))

    def _block(self) -> str:
        def build_elements(tag: str, max_words: int) -> str:
            count = self._count(2, 5)
            return "".join(
                self._content(tag, self._words(1, max_words)) for _ in range(count)
            )

        match self._rng.randrange(32):
            case 0 | 1 | 2:
                return self._content(self._rng.choice(["h2", "h3"]), self._words(1, 9))
            case 3 | 4:
                return "<{0}>{1}</{0}>".format(
                    self._rng.choice(["ul", "ol"]), build_elements("li", 40)
                )
            case 5:
                return (
                    f"<blockquote>{self._content('p', self._words(4, 80))}</blockquote>"
                )
            case 6:
                return self._content(
                    self._rng.choice(["pre", "blockquote"]), self._words(2, 80)
                )
            case 7:
                return f"<table><tr>{build_elements('th', 3)}</tr><tr>{build_elements('td', 9)}</tr></table>"
            case 8:
                return f"<figure><img>{self._content('figcaption', self._words(2, 20))}</figure>"
        paragraph = self._content(
            self._paragraph_tag, self._words(self._rng.choice([1, 20]), 220)
        )
        return paragraph + self._some(0.08, self._interruption)

    def _interruption(self) -> str:
        """Generate in-article boilerplate that is identifiable by its markup or its links."""
        role = self._rng.choice(["advert", "side", "form", "notice"])
        if self._chance(0.3):
            return self._part(role, self._rng.choice([self._link, self._links])(10))
        return self._part(role, self._filler(), hinted=True)

    def _content(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        words = text.split()
        if self._chance(0.25):
            link_start = self._rng.randrange(len(words))
            words[link_start] = f'<a href="/">{words[link_start]}'
            words[min(link_start + self._count(1, 8), len(words)) - 1] += "</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self._rng.choice(["h1", "div", "div"]), self._link(3)
        )
        return self._part(
            "header", site_name + self._some(0.4, self._menu, lambda: self._filler(12))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.5, self._menu, self._filler) + self._filler(20)
        )

    def _side(self) -> str:
        def build_widget() -> str:
            content = (
                self._links(10)
                if self._chance(0.6)
                else self._link(9) + self._filler(70)
            )
            container_role = self._rng.choice(["wrapper", "wrapper", "article"])
            return self._maybe(
                container_role, self._some(0.8, self._subheading) + content
            )

        return self._part(
            "side",
            build_widget() + self._some(0.3, build_widget, self._advert, self._form),
        )

    def _notice(self) -> str:
        return self._part("notice", self._filler() + self._some(0.6, self._button))

    def _advert(self) -> str:
        return self._part(
            "advert", self._filler(30) if self._chance(0.6) else self._link(15)
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 5)}</label><input>{self._button()}"
        return self._part("form", self._some(0.5, self._filler) + fields)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._link(2) if self._chance(0.5) else self._words(1, 4)
            content = (
                author_template.format(author) + f"<p>{self._words(min_words, 160)}</p>"
            )
            return f"<li>{content}</li>" if use_list else self._part("comment", content)

        author_template = self._rng.choice(
            ["", "<div>{}</div>", "<b>{}</b>", "<p>{}</p>", "<h4>{}</h4>"]
        )
        use_list = self._chance(0.25)
        min_words = self._rng.choice([3, 30])
        thread = "".join(build_comment() for _ in range(self._count(1, 10)))
        heading = self._some(0.7, self._subheading)
        thread = f"<ol>{thread}</ol>" if use_list else thread
        return self._part("comments", heading + thread + self._some(0.4, self._form))

    def _part(self, role: str, content: str, hinted: bool = False) -> str:
        semantic_tag, class_names = _MARKUP[role]
        tag = semantic_tag if self._chance(self._semantic) else "div"
        has_class = self._chance(self._named) or (hinted and tag == "div")
        class_name = self._rng.choice(class_names.split()) if has_class else ""
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _maybe(self, role: str, content: str, probability: float = 0.5) -> str:
        return self._part(role, content) if self._chance(probability) else content

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        """Call each builder with the given probability, in random order, and join the output."""
        shuffled = self._rng.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._count(2, 7))]
        return (
            " | ".join(links)
            if self._chance(0.35)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _subheading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self._count(2, 4), self._words(1, 4))

    def _button(self) -> str:
        return f"<button>{self._words(1, 2)}</button>"

    def _filler(self, max_words: int = 50) -> str:
        text = f"{self._words(3, max_words)} {self._some(0.3, lambda: self._link(3))}"
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._count(min_words, max_words)
        return self._rng.randbytes(3 * count).hex(" ", 3)

    def _count(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly from ``[low, high]``, favouring small values."""
        return round(low * (high / low) ** self._rng.random())

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
