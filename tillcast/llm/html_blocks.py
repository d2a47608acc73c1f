"""Parse an HTML page into leaf text blocks and extract features from each block's ancestors and text."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?(?P<body>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")

# Inline elements, void elements (no content), and start tags that implicitly close certain open elements.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp small source span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in `class`, `id` and `role`, that usually indicate article content or boilerplate.
ARTICLE_TAGS = {"article", "main"}
ARTICLE_KEYWORDS = set(
    "article blog body content entry main post prose story text".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising alert aside banner bottom breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer discussion
    disqus feedback foot footer gdpr head header legal links login masthead menu meta modal nav navbar navigation
    newsletter notice notification overlay pager pagination popular popup promo rail recommended related replies reply
    respond responses search share sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser
    thread toolbar topbar trending widget""".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `furniture` is the nearest ancestor-or-self that is marked as boilerplate."""

    tag: str
    parent: "Element | None"
    tags: tuple[str, ...]
    marked: str = "nothing"
    in_article: bool = False
    furniture: "Element | None" = None
    characters: int = 0
    child_characters: int = 0
    holds_headline: bool = False
    in_story: bool = False


@dataclass(slots=True)
class Block:
    text: str
    linked: int
    element: Element

    @property
    def unlinked(self) -> int:
        return max(len(self.text) - self.linked, 0)

    @property
    def container(self) -> Element:
        return self.element.parent or self.element


class Page:
    """An HTML page parsed into `blocks` in document order. Unclosed, unmatched and truncated tags are tolerated.

    Comments, scripts, styles and similar elements are skipped. Entities are decoded and whitespace is collapsed.
    """

    def __init__(self, html: str):
        self.title, self.blocks = "", []
        self._open = [Element("page", None, ())]
        self._elements = self._open[:]
        self._depths = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        parts = _MARKUP.split(html.lstrip("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for raw_tag, body, closing_slash, tag, attributes, text in zip(
            *[iter(parts[1:])] * 6
        ):
            if tag and closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(body).split())
            if text:
                self._add_text(text)
        self._end_block()

    def features(self) -> list[list[str]]:
        """Return the feature names for each block."""
        headline = self._headline()
        self._measure(headline)
        self._unmark_wrappers()
        total_chars = max(self._elements[0].characters, 1)
        main_container = max(
            self._elements,
            key=lambda element: element.child_characters * (not element.furniture),
        )
        has_article = any(
            block.element.in_article and not block.element.furniture
            for block in self.blocks
        )
        block_features = []
        after_headline = False
        section_starts = {}
        for block in self.blocks:
            element, text = block.element, block.text
            if element.furniture:
                zone = "furniture"
            else:
                zone = (
                    "article"
                    if element.in_article
                    else "outside" if has_article else "unmarked"
                )
            position = (
                "none"
                if not headline
                else "is" if block is headline else (after_headline, element.in_story)
            )
            link_density = f"links={min(4 * block.linked // len(text), 3)}"
            copyright_flag = f"copyright={'©' in text}"
            zone_features = [
                *element.tags,
                f"marked={element.marked}",
                f"tag={element.tag}",
                f"parent={block.container.tag}",
                f"headline={position} in_article={element.in_article}",
                f"words={(text.count(' ') + 1).bit_length()}",
                f"share={4 * block.container.child_characters // total_chars}",
                f"fullest={_relation_to_main_container(block, main_container)} in_story={element.in_story} headline={bool(headline)}",
                f"opens_with={section_starts.setdefault(block.container, _classify_section_start(block))}",
                link_density,
                copyright_flag,
            ]
            block_features.append(
                [
                    zone,
                    link_density,
                    copyright_flag,
                    *[f"{zone} {name}" for name in zone_features],
                ]
            )
            after_headline |= block is headline
        return block_features

    def _headline(self) -> Block | None:
        headings = [block for block in self.blocks if block.element.tag in ("h1", "h2")]
        candidates = [
            block
            for block in headings
            if block.element.tag == "h1" or block.text in self.title
        ]
        return max(
            candidates,
            key=lambda block: (
                block.element.in_article,
                not block.element.furniture,
                len(block.text) - block.linked,
            ),
            default=None,
        )

    def _measure(self, headline: Block | None) -> None:
        """Count non-link characters and set `in_story` on the smallest subtree with the headline and body text."""
        for element in self._elements:
            element.characters = element.child_characters = 0
        for block in self.blocks:
            non_link_chars = block.unlinked * (block is not headline)
            block.element.characters += non_link_chars
            block.container.child_characters += non_link_chars * (
                block.element.furniture is not block.element
            )
        for element in reversed(self._elements[1:]):
            element.parent.characters += element.characters
        element = headline and headline.element
        story_root = None
        while element:
            element.holds_headline = True
            if (
                not story_root
                and element.characters
                and element.furniture is not element
            ):
                story_root = element
            element = element.parent
        for element in self._elements:
            element.in_story = element is story_root or bool(
                element.parent and element.parent.in_story
            )

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate mark from layout wrappers, such as a `with-sidebar` element or a page-wide form.

        A wrapper has more text of its own than the page has outside all boilerplate, and contains either the
        headline or the most article-marked text.
        """
        own_chars, article_chars = Counter(), Counter()
        for block in self.blocks:
            own_chars[block.element.furniture] += block.unlinked
            article_chars[block.element.furniture] += (
                block.unlinked * block.element.in_article
            )
        top_candidate = max(+article_chars, key=article_chars.get, default=None)
        has_headline = self._elements[0].holds_headline
        wrappers = {
            node
            for node in own_chars
            if node
            and own_chars[node] > own_chars[None]
            and node.tag not in ("aside", "footer", "header", "nav")
            if node.holds_headline
            or node is top_candidate
            and not has_headline
            and not article_chars[None]
        }
        for element in self._elements if wrappers else ():
            if element.furniture in wrappers:
                element.furniture = None

    def _add_text(self, text: str) -> None:
        self._pieces.append(_decode_entities(text))
        self._linked += len(self._pieces[-1].strip()) * self._in_link

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._linked, self._open[-1]))
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        else:
            self._end_block()
            if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
                tags_to_close = (
                    set()
                    if tag in ("button", "svg")
                    else {"p", *IMPLIED_END_TAGS.get(tag, ())}
                )
                while self._open[-1].tag in tags_to_close:
                    self._depths[self._open.pop().tag] -= 1
                self._open.append(_make_element(tag, attributes, self._open[-1]))
                self._elements.append(self._open[-1])
                self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        self._end_block()
        self._in_link &= tag not in ("li", "nav", "p", "td")
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop().tag] -= 1


def _relation_to_main_container(block: Block, main_container: Element) -> str:
    """Return a block's position relative to `main_container`, the element whose children contain the most text."""
    container = block.container
    if container is main_container:
        return "in"
    if main_container in (
        container.parent,
        container.parent and container.parent.parent,
    ):
        return "below"
    return (
        "above"
        if container is main_container.parent
        else "beside" if container.parent is main_container.parent else "away"
    )


def _classify_section_start(block: Block) -> str:
    """Classify a section's first block as a link, heading, prose or label.

    Article sections typically start with a heading or prose, comments with an author name, and teasers with a link.
    """
    if block.linked > block.unlinked:
        return "link"
    if block.element.tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return "heading"
    return "prose" if block.text.count(" ") > 3 else "label"


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _make_element(tag: str, attributes: str, parent: Element) -> Element:
    keywords, is_hidden = set(), False
    if attributes and tag not in ("body", "html"):
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "itemprop", "role")
        )
        keywords = {word.lower() for word in _NAME_PART.findall(names)}
        is_hidden = "hidden" in attr_values or bool(
            _INVISIBLE.search(attr_values.get("style", ""))
        )
    tags = (
        parent.tags
        if tag in parent.tags or len(parent.tags) > 32
        else (*parent.tags, tag)
    )
    element = Element(
        tag, parent, tags, parent.marked, parent.in_article, parent.furniture
    )
    if is_hidden or tag in BOILERPLATE_TAGS or keywords & BOILERPLATE_KEYWORDS:
        element.marked, element.furniture = "furniture", element
        element.in_article |= tag in ARTICLE_TAGS
    elif tag in ARTICLE_TAGS or keywords & ARTICLE_KEYWORDS:
        element.marked, element.in_article = (
            tag if tag in ARTICLE_TAGS else "named"
        ), True
    return element
