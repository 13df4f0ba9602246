"""Parse a web page into a flat list of text blocks with shallow features (Kohlschuetter et al., WSDM 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Matches comments, raw text elements, tags and declarations. Each may be truncated by the end of the input.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")

# Approximates one word in scripts written without spaces: up to five Thai, Lao, Myanmar or Khmer characters,
# or up to two kana or Han characters.
UNSPACED_WORD_PATTERN = re.compile(
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF]{1,5}|[\u3040-\u30FF\u3400-\u9FFF\U00020000-\U0003FFFF]{1,2}"
)

# Inline elements do not split a block, void elements have no content, and hidden elements have no visible text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb rp rt ruby s"
    " samp small span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)

# Elements that contain prose, and elements implicitly closed by the next opening tag of the same type.
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header"
    " legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion"
    " recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar trending widget".split()
)

# Tags and class, id or role keywords that indicate article content.
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

# Boilerplate hint strengths, weakest first: a match in a heading id or a partial match in a section id (both are
# often generated from the title), a partial match in any other name, and a match on the whole name or the tag.
WORD_OF_ANCHOR, WORD_OF_NAME, WHOLE_NAME = 1, 2, 4


class Features(NamedTuple):
    """Classifier features for a block: six count features, followed by context features for ambiguous cases.

    The *core* of a page is the element where its non-link words are concentrated. Inside the core, ``in_core`` is 1,
    or 0 if the core is not distinct from the rest of the page. Outside it is -1, or -2 if the core's tag is in
    ``ARTICLE_TAGS``. ``hint`` sums the boilerplate hints of the elements enclosing the block, excluding those that
    also enclose the core. ``hinted_words`` and ``hinted_link_density`` describe the outermost such element.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_prose: bool
    heading_level: int
    in_core: int
    hint: int
    hinted_words: int
    hinted_link_density: float


COUNT_FEATURES = Features._fields[:6]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    own_hint: int = 0
    is_article: bool = False
    # Inherited by all descendants.
    unseen: bool = False
    in_link: bool = False
    in_core: bool = False
    hint: int = 0
    hinted: "_Element | None" = None
    # Aggregated over the element's subtree.
    blocks: int = 0
    words: int = 0
    linked_words: float = 0
    has_headline: bool = False


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def extract_text_blocks(html: str) -> list[tuple[str, Features]]:
    """Return the text and features of each visible block in document order.

    Entities are decoded and whitespace is collapsed. Any string is accepted, including malformed HTML.
    """
    elements, blocks = _parse_html(html)
    _aggregate_subtree_counts(elements, blocks)
    core = _find_core_element(elements, blocks)
    _propagate_context(elements, core)
    # A core that contains all of the page's link lists is effectively the whole page.
    menus_in_core = [
        block.element.in_core for block in blocks if block.link_density > 0.7
    ]
    is_core_distinct = (
        core.is_article
        or not all(menus_in_core)
        or not menus_in_core
        and core.blocks < len(blocks)
    )
    inside_value = int(is_core_distinct)
    outside_value = -2 if core.tag in ARTICLE_TAGS else -1
    sentinel = _Block("", 0, 0.0, elements[0])
    return [
        (
            block.text,
            Features(
                block.words,
                block.link_density,
                prev_block.words,
                prev_block.link_density,
                next_block.words,
                next_block.link_density,
                element.tag in PROSE_TAGS,
                HEADING_LEVELS.get(element.tag, 0),
                inside_value if element.in_core else outside_value,
                element.hint,
                element.hinted.words if element.hint else 0,
                (
                    element.hinted.linked_words / element.hinted.words
                    if element.hint
                    else 0.0
                ),
            ),
        )
        for prev_block, block, next_block in zip(
            [sentinel, *blocks], blocks, [*blocks[1:], sentinel]
        )
        for element in [block.element]
    ]


def _parse_html(html: str) -> tuple[list[_Element], list[_Block]]:
    """Parse HTML into its elements, in opening tag order, and its text blocks."""
    current = _Element("", None)
    elements, containers, open_counts = [current], [current], Counter()
    blocks, text_parts, link_parts = [], [], []

    def add_text(text: str) -> None:
        if not current.unseen:
            text_parts.append(_decode_entities(text))
            if current.in_link:
                link_parts.append(text_parts[-1])

    def flush_block() -> None:
        if text := " ".join("".join(text_parts).split()):
            word_count = _count_words(text)
            link_word_count = _count_words(" ".join(" ".join(link_parts).split()))
            blocks.append(
                _Block(
                    text,
                    word_count,
                    min(link_word_count / word_count, 1.0),
                    containers[-1],
                )
            )
        text_parts.clear()
        link_parts.clear()

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_counts[tag]:
            closed, current = current, current.parent
            open_counts[closed.tag] -= 1
            if closed is containers[-1]:
                flush_block()
                containers.pop()
            if closed.tag == tag:
                break

    position = 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add_text(" ")
        elif tag == "hr":
            flush_block()
        elif is_end_tag:
            close_tag(tag)
        elif tag not in VOID_TAGS and not (
            attributes.endswith("/") and (current.unseen or tag in HIDDEN_TAGS)
        ):
            is_container = tag not in INLINE_TAGS and not current.unseen
            if is_container and containers[-1].tag == "p":
                close_tag("p")
            if tag in IMPLICITLY_CLOSED_TAGS and tag in (
                current.tag,
                containers[-1].tag,
            ):
                close_tag(tag)
            current = _open_element(tag, attributes, current)
            elements.append(current)
            open_counts[tag] += 1
            if is_container:
                flush_block()
                containers.append(current)
    add_text(html[position:])
    flush_block()
    return elements, blocks


def _count_words(text: str) -> int:
    """Count the words in whitespace-normalised text, estimating for scripts written without spaces.

    Splitting on spaces alone would give a Chinese paragraph with a single link a link density of 1.
    """
    if not text.isascii():
        return len(UNSPACED_WORD_PATTERN.sub("_ ", text).split())
    return text.count(" ") + 1 if text else 0


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight digits already
    # exceed the highest Unicode code point.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag, parent, WHOLE_NAME * (tag in BOILERPLATE_TAGS), tag in ARTICLE_TAGS
    )
    element.unseen = parent.unseen or tag in HIDDEN_TAGS
    element.in_link = parent.in_link
    for name, value in (
        ATTRIBUTE_PATTERN.findall(attributes)
        if attributes and tag not in ("html", "body")
        else ()
    ):
        name = name.lower()
        if name == "href":
            element.in_link = True
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            element.unseen = True
        elif name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                words = {
                    word.lower()
                    for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", token)
                }
                if words & BOILERPLATE_KEYWORDS:
                    element.own_hint = max(
                        element.own_hint,
                        _hint_strength(tag, name, words <= BOILERPLATE_KEYWORDS),
                    )
                elif (
                    words & ARTICLE_KEYWORDS
                    and tag not in PROSE_TAGS
                    and tag not in INLINE_TAGS
                ):
                    element.is_article = True
    return element


def _hint_strength(tag: str, attribute: str, is_full_match: bool) -> int:
    if attribute == "id" and (
        tag in HEADING_LEVELS or tag == "section" and not is_full_match
    ):
        return WORD_OF_ANCHOR
    return WHOLE_NAME if is_full_match else WORD_OF_NAME


def _aggregate_subtree_counts(elements: list[_Element], blocks: list[_Block]) -> None:
    for block in blocks:
        block.element.blocks += 1
        block.element.words += block.words
        block.element.linked_words += block.words * block.link_density
        block.element.has_headline = block.element.tag == "h1"
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.words += element.words
        element.parent.linked_words += element.linked_words
        element.parent.has_headline |= element.has_headline


def _find_core_element(elements: list[_Element], blocks: list[_Block]) -> _Element:
    """Return the element whose own blocks have the most non-link words, or its enclosing article.

    Markup only affects the weighting: words score higher next to a headline or inside an article, and lower for
    each enclosing boilerplate hint. A hint that encloses all the text discounts every word equally, so it does not
    change the ranking.
    """
    root = elements[0]
    weights = {root: 1.0}
    article_of = {root: None}
    container_of = {root: root}
    for element in elements[1:]:
        parent = element.parent
        may_be_wrapper = element.own_hint < WHOLE_NAME or element.tag == "form"
        is_trusted = (
            element.tag in ARTICLE_TAGS or element.has_headline and may_be_wrapper
        )
        weights[element] = weights[parent] * (
            1 if is_trusted else 0.6**element.own_hint
        )
        outer = article_of[parent]
        is_nested = outer is not None and (
            outer.tag == "article" or outer.has_headline and not element.has_headline
        )
        article_of[element] = element if element.is_article and not is_nested else outer
        # Skip single-block wrappers so that the block stays grouped with its neighbours.
        container_of[element] = (
            element
            if element.blocks > 1 or element.is_article
            else container_of[parent]
        )

    def introduces_paragraph(heading: _Element, next_element: _Element) -> bool:
        return next_element.tag == "p" and container_of[heading].blocks < len(blocks)

    # A heading that is alone in its wrapper and not followed by a paragraph is more likely the site name.
    headings = [
        el
        for el, next_el in pairwise(
            block.element for block in blocks if block.link_density < 1
        )
        if el.tag in ("h1", "h2")
        and (
            el.parent is container_of[el]
            or article_of[el]
            or introduces_paragraph(el, next_el)
        )
    ]
    h1_containers = {
        container_of[heading] for heading in headings if heading.tag == "h1"
    }
    scores = Counter()
    heading_containers = {container_of[heading] for heading in headings}
    for block in blocks:
        owner = container_of[block.element]
        # Group an article body, or one of several sections, with its sibling heading.
        if (
            owner is not root
            and container_of[owner.parent] in heading_containers
            and not (owner.has_headline or owner.is_article)
        ):
            owner = container_of[owner.parent]
        boost = (6 if owner in h1_containers else 1) * (3 if article_of[owner] else 1)
        scores[owner] += (
            block.words * (1 - block.link_density) * weights[block.element] * boost
        )
    best = max(scores, key=scores.get, default=root)
    return best if best.has_headline else article_of[best] or best


def _propagate_context(elements: list[_Element], core: _Element) -> None:
    core.in_core, ancestor = True, core
    while ancestor:
        ancestor.own_hint, ancestor = 0, ancestor.parent
    for element in elements[1:]:
        element.in_core |= element.parent.in_core
        element.hint = element.parent.hint + element.own_hint
        element.hinted = element.parent.hinted or (
            element if element.own_hint else None
        )
