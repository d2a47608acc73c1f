"""Generate labelled training pages from an unlabelled crawl.

Semantic markup provides weak labels: main text is any non-boilerplate text inside `article` or `main`. A model
trained only on those pages would overfit to that markup, so each sampled article is also rendered into random
layouts, with and without semantic tags and class names. The synthetic boilerplate uses the article's own
vocabulary, which forces the model to rely on structure and formatting rather than language or topic.
"""

import math
import random
from collections.abc import Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.frames import (
    bounded_sample,
    checkpoint_and_free_shuffles,
    text_or_empty,
)
from tillcast.llm.html_blocks import (
    ARTICLE_TAGS,
    ARTICLE_KEYWORDS,
    BOILERPLATE_KEYWORDS,
    Page,
)
from tillcast.llm.texts import column_to_strings

_MAX_PARAGRAPHS = 24


def build_labelled_pages(
    pages: DataFrame, max_pages: int = 300, layouts: int = 1500
) -> DataFrame:
    """Return `html` and `main_blocks` for up to `max_pages` sampled pages and about `layouts` synthetic variants."""
    non_empty_pages = pages.select(text_or_empty("html").alias("html")).filter(
        col("html") != ""
    )
    sample = checkpoint_and_free_shuffles(
        bounded_sample(non_empty_pages, "html", max_pages)
    )
    layouts_per_page = math.ceil(layouts / max(sample.count(), 1))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in column_to_strings(batch["html"]):
                if examples := list(_generate_examples(html, layouts_per_page)):
                    yield pa.record_batch(
                        list(map(list, zip(*examples))), ["html", "main_blocks"]
                    )

    return sample.mapInArrow(label_batches, "html string, main_blocks array<string>")


def _generate_examples(html: str, layouts: int) -> Iterator[tuple[str, list[str]]]:
    blocks = Page(html).blocks
    article_blocks = [
        block for block in blocks if ARTICLE_TAGS.intersection(block.element.tags)
    ]
    main_texts = [block.text for block in article_blocks if not block.element.furniture]
    if main_texts:
        yield html, main_texts
    if paragraphs := main_texts or [block.text for block in blocks]:
        rng = random.Random(html)
        for _ in range(layouts):
            layout = _SyntheticLayout(rng, paragraphs)
            yield layout.page(), layout.main_blocks


class _SyntheticLayout:
    """A random page layout for the given paragraphs, marked up with semantic tags, class names, or neither."""

    def __init__(self, rng: random.Random, paragraphs: list[str]):
        self.draw = rng
        self.main_blocks = []
        self.naming = 1.0
        self.style = rng.choice(["tags", "names", "bare"])
        self.paragraphs = rng.choices(
            paragraphs, k=rng.randint(1, rng.choice([3, 8, _MAX_PARAGRAPHS]))
        )
        self.vocabulary = " ".join(self.paragraphs).split()

    def page(self) -> str:
        title = self.words(3, 10)
        main = self.article(title)
        # Leave some boilerplate unmarked, but only outside the article: inside, it would look just like main text.
        self.naming = 0.9
        main += self.some(0.4, self.links, self.comments, self.form, self.teasers)
        if self.chance(0.4):
            main = self.marked_as_article("main", main)
        columns = [main, self.some(0.6, self.sidebar)]
        self.draw.shuffle(columns)
        wrapper = self.draw.choice(
            ["{}", "<div>{}</div>", '<div class="with-sidebar">{}</div>']
        )
        content = wrapper.format("".join(columns))
        if self.chance(0.1):
            footer_row = f"<tr><td>&copy; {self.filler(1, 9)}</td></tr>" * self.chance(
                0.5
            )
            content = "<table><tr><td>{}</td><td>{}</td></tr>{}</table>".format(
                *columns, footer_row
            )
        preamble = self.some(0.6, self.notice, self.header, self.menu, self.advert)
        body = (
            preamble
            + content
            + self.some(0.3, self.advert, self.comments, self.notice)
            + self.some(0.9, self.footer)
        )
        body = self.draw.choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<div>{}</div>", "<form>{}</form>"]
        ).format(body)
        return f"<html><head><title>{escape(title) * self.chance(0.8)}</title></head><body>{body}</body></html>"

    def article(self, title: str) -> str:
        headline = (
            self.kept(self.draw.choice(["h1", "h1", "h1", "h2"]), title)
            if self.chance(0.85)
            else ""
        )
        if self.style != "bare" and self.chance(0.25):
            headline = self.furniture(
                "header", f'{headline}<p class="byline">{self.filler(2, 6)}</p>'
            )
        boilerplate_builders = (
            [] if self.style == "bare" else [self.advert, self.links, self.form]
        )
        passages = [
            self.passage(text) + self.some(0.06, *boilerplate_builders)
            for text in self.paragraphs
        ]
        if self.chance(0.2):
            tag = "section" if self.style == "tags" else "div"
            size = self.draw.randint(1, 4)
            passages = [
                f"<{tag}>{''.join(passages[i : i + size])}</{tag}>"
                for i in range(0, len(passages), size)
            ]
        body = "".join(passages)
        if self.chance(0.3):
            body = self.marked_as_article(self.draw.choice(["div", "section"]), body)
        content = (
            headline
            + body
            + (
                ""
                if self.style == "bare"
                else self.some(0.1, self.footer, self.comments)
            )
        )
        return (
            content
            if self.style == "bare" and self.chance(0.2)
            else self.marked_as_article("article", content)
        )

    def passage(self, text: str) -> str:
        subheading = (
            self.kept(self.draw.choice(["h2", "h3", "h4"]), self.words(1, 7))
            if self.chance(0.12)
            else ""
        )
        paragraph = self.kept(
            self.draw.choice(["p"] * 12 + ["div", "pre", "blockquote"]), text
        )
        if self.chance(0.15):
            outer, tag = self.draw.choice(
                [
                    ("ul", "li"),
                    ("ol", "li"),
                    ("tr", "td"),
                    ("dl", "dd"),
                    ("blockquote", "p"),
                ]
            )
            group = f"<{outer}>{''.join(self.kept(tag, self.words(1, 12)) for _ in self.times(1, 4))}</{outer}>"
            paragraph += f"<table>{group}</table>" if outer == "tr" else group
        return subheading + paragraph

    def kept(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = escape(text).split(" ")
        if self.chance(0.2):
            link_start = self.draw.randrange(len(words))
            words[link_start : link_start + 4] = [
                f'<a href="/">{" ".join(words[link_start : link_start + 4])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def header(self) -> str:
        site_name = self.draw.choice(
            ["<h1>{}</h1>", "<div>{}</div>", '<a href="/">{}</a>']
        ).format(self.filler(1, 3))
        return self.furniture(
            "header", site_name + f"<p>{self.filler(3, 12)}</p>" * self.chance(0.5)
        )

    def menu(self) -> str:
        items = [f'<a href="/">{self.filler(1, 2)}</a>' for _ in self.times(2, 8)]
        return self.furniture(
            "nav",
            (
                f"<ul><li>{'<li>'.join(items)}</ul>"
                if self.chance(0.7)
                else " | ".join(items)
            ),
        )

    def links(self) -> str:
        items = "".join(
            f'<li><a href="/">{self.filler(2, 10)}</a></li>' for _ in self.times(2, 5)
        )
        return self.furniture("aside", f"<h3>{self.filler(1, 3)}</h3><ul>{items}</ul>")

    def teasers(self) -> str:
        cards = [
            f'<h3><a href="/">{self.filler(3, 8)}</a></h3><p>{self.filler(8, 30)}</p>'
            for _ in self.times(1, 3)
        ]
        return self.furniture(
            "aside", "".join(self.marked_as_article("article", card) for card in cards)
        )

    def sidebar(self) -> str:
        about_section = f"<h3>{self.filler(1, 3)}</h3>" * self.chance(0.6) + self.some(
            0.6, self.chatter
        )
        return self.furniture(
            "aside",
            about_section + self.some(0.5, self.links, self.advert, self.teasers),
        )

    def advert(self) -> str:
        template = self.draw.choice(["{}", "{}.", "<p>{}.</p>", '<a href="/">{}</a>'])
        return self.furniture("div", template.format(self.filler(2, 25)))

    def notice(self) -> str:
        return self.furniture(
            "div", f"<p>{self.filler(8, 40)}.</p><button>{self.filler(1, 2)}</button>"
        )

    def form(self) -> str:
        fields = f"<label>{self.filler(1, 3)}</label><input><button>{self.filler(1, 2)}</button>"
        return f"<form><p>{self.filler(4, 20)}.</p>{fields}</form>"

    def comments(self) -> str:
        byline = self.draw.choice(
            [
                "",
                "<div><b>{}</b></div>",
                "<span>{}</span>",
                "<p>{}</p>",
                '<a href="/">{}</a>',
            ]
        )
        posts = [
            byline.format(self.filler(1, 3)) + self.chatter() for _ in self.times(1, 4)
        ]
        wrapped_posts = [
            (
                self.marked_as_article("article", post)
                if self.chance(0.3)
                else f"<div>{post}</div>"
            )
            for post in posts
        ]
        return self.furniture(
            "section",
            f"<h3>{self.filler(1, 2)}</h3>" * self.chance(0.6) + "".join(wrapped_posts),
        )

    def chatter(self) -> str:
        return "".join(
            f"<p>{self.filler(4, 90)}.</p>"
            for _ in self.times(1, self.draw.choice([1, 2, 6]))
        )

    def footer(self) -> str:
        line = self.draw.choice(["&copy; {}", "<p>&copy; {}</p>", "<p>{}.</p>"]).format(
            self.filler(2, 30)
        )
        return self.furniture("footer", self.some(0.4, self.menu) + line)

    def furniture(self, tag: str, inner_html: str) -> str:
        if self.style == "tags" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        return self.named(
            tag if self.style == "tags" else "div", BOILERPLATE_KEYWORDS, inner_html
        )

    def marked_as_article(self, tag: str, inner_html: str) -> str:
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if self.style == "tags"
            else self.named("div", ARTICLE_KEYWORDS, inner_html)
        )

    def named(self, tag: str, keywords: set[str], inner_html: str) -> str:
        class_name = (
            self.draw.choice(sorted(keywords))
            if self.style != "bare" and self.chance(self.naming)
            else "box"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.draw.choices(
                self.vocabulary, k=self.draw.randint(min_words, max_words)
            )
        )

    def filler(self, min_words: int, max_words: int) -> str:
        """Generate random boilerplate text. The prefix prevents it from matching an article block."""
        return "x" + escape(self.words(min_words, max_words))

    def some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.draw.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
