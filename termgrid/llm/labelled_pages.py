"""Generate the synthetic labelled pages used to train the default block classifier.

The classifier ignores the words themselves and only uses word counts, link density and position. Pages are
therefore generated from placeholder words in common layouts: semantic elements, descriptive class names, plain
containers, or no containers at all. As on real sites, much of the markup is misleading, such as a wrapper named
"has-sidebar" or an article section named "legal-history". Real labelled pages from the target sites can replace
or supplement this data.
"""

import random
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MARKUP_STYLES = (*("elements", "classes", "bare", "mixed") * 2, "flat")

# Maps each page section to its semantic element and class name.
SECTION_MARKUP = {
    "advert": ("aside", "advert"),
    "article": ("article", "post"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "notice"),
    "sidebar": ("aside", "sidebar"),
}
WRAPPER_TAGS = ['div class="has-sidebar"', 'div class="post category-social"']


def generate_labelled_pages(
    spark: SparkSession, pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``pages`` synthetic pages with ``html`` and ``main_text`` columns."""
    samples = (
        _PageGenerator(
            random.Random(f"{seed}/{i}"), MARKUP_STYLES[i % len(MARKUP_STYLES)]
        )
        for i in range(pages)
    )
    rows = [
        {"html": page.html, "main_text": "\n\n".join(page.main_blocks)}
        for page in samples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self._rng = rng
        self._style = style
        self._numbers = count()
        self.main_blocks: list[str] = []
        self._longest = rng.choice([24, 40, 80, 160, 400])
        before = self._some("notice", "header", "menu", "advert", "sidebar")
        article = self._misleading(
            self._marked("article", self._article()), WRAPPER_TAGS
        )
        if style in ("classes", "bare") and rng.random() < 0.12:
            article += (
                self._some("advert", "menu")
                + f"<div>{self._several('p', 40, 120, is_main=True)}</div>"
            )
        after = self._some("advert", "comments", "form", "sidebar", "footer")
        if style == "flat" and after:
            after = self._furniture("menu") + after
        self.html = f"<html><body>{self._misleading(before + article + after, [*WRAPPER_TAGS, 'form'])}</body></html>"

    def _marked(self, section: str, content: str, style: str | None = None) -> str:
        style = style or (
            self._rng.choice(MARKUP_STYLES[:3])
            if self._style == "mixed"
            else self._style
        )
        if style == "flat":
            return content
        element, name = SECTION_MARKUP[section]
        attribute = self._rng.choice(["class", "class", "class", "id"])
        name = self._rng.choice([name, f"{name}-box"])
        start_tag = {
            "elements": element,
            "classes": f'div {attribute}="{name}"',
            "bare": "div",
        }[style]
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _misleading(self, content: str, wrappers: list[str]) -> str:
        """Occasionally wrap the content in an element that looks like boilerplate."""
        start_tag = self._rng.choice(wrappers)
        return (
            f"<{start_tag}>{content}</{start_tag.split()[0]}>"
            if self._rng.random() < 0.15
            else content
        )

    def _anchor(self) -> str:
        """Return an id or class attribute that makes a section or heading look like boilerplate, or an empty string."""
        attribute_weights = {
            "": 12,
            ' id="legal-history"': 6,
            ' class="social-science"': 2,
        }
        return self._rng.choices(
            list(attribute_weights), list(attribute_weights.values())
        )[0]

    def _block(
        self,
        tag: str,
        min_words: int,
        most: int,
        link_density: float = 0,
        is_main: bool = False,
    ) -> str:
        words = [
            f"w{next(self._numbers)}" for _ in range(self._rng.randint(min_words, most))
        ]
        if is_main:
            self.main_blocks.append(" ".join(words))
        link_end = round(link_density * len(words))
        return f'<{tag}><a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}</{tag.split()[0]}>'

    def _several(self, *args, **kwargs) -> str:
        return "".join(
            self._block(*args, **kwargs) for _ in range(self._rng.randint(2, 6))
        )

    def _some(self, *sections: str) -> str:
        probability = self._rng.choice([0, 0.7, 0.9])
        has_hints = self._style not in ("bare", "flat")
        selected = [section for section in sections if self._rng.random() < probability]
        return "".join(
            self._marked(section, self._furniture(section, has_hints))
            for section in selected
        )

    def _furniture(self, section: str, allow_long: bool = True) -> str:
        tag = self._rng.choice(["p", "div"])
        max_words = self._rng.choice(
            [15, 15, 40, 40, 160] if allow_long else [8, 15, 40]
        )
        match section:
            case "menu":
                link_list = f"<ul>{self._several('li', 1, 3, 1)}</ul>"
                return self._rng.choice(
                    [
                        link_list,
                        self._several(tag, 1, 3, 1),
                        self._block("div", 4, 12, 0.8),
                    ]
                )
            case "header":
                return self._block(
                    self._rng.choice(["h1", "div"]), 1, 4, self._rng.randint(0, 1)
                )
            case "sidebar":
                teasers = f"<ul>{self._several(self._rng.choice(['li', 'li', 'p', 'h3']), 3, 30, 1)}</ul>"
                return (
                    self._block(self._rng.choice(["h2", "h3"]), 1, 7)
                    + self._block(tag, 5, max_words)
                    + teasers
                )
            case "comments" if self._style != "flat" and self._rng.random() < 0.4:
                return self._several("p", 3, max_words) + self._several("p", 3, 30)
            case "comments":
                authors = [
                    self._block("div", 0, 4, 0.4)
                    for _ in range(self._rng.randint(1, 4))
                ]
                comments = "".join(
                    f"<div>{author}{self._block(tag, 3, max_words)}</div>"
                    for author in authors
                )
                return self._block("h2", 1, 7) + comments
            case _:
                heading = (
                    self._block(self._rng.choice(["h2", "h3", "h4"]), 1, 6)
                    if self._rng.random() < 0.2
                    else ""
                )
                return heading + self._block(
                    tag, 3, max_words, self._rng.choice([0, 0, 0.2, 0.6])
                )

    def _inset(self) -> str:
        """Generate boilerplate inside the article. It can only be long when a semantic element clearly marks it."""
        section = self._rng.choice(
            ["advert", "comments", "footer", "form", "notice", "sidebar"]
        )
        if self._style in ("bare", "flat"):
            return self._furniture("menu")
        style = self._rng.choice(MARKUP_STYLES[:2])
        return self._marked(
            section, self._furniture(section, style == "elements"), style
        )

    def _article(self) -> str:
        rng = self._rng
        headline = (
            self._block(rng.choice(["h1", "h1", "h1", "h2"]), 1, 14, is_main=True)
            if rng.random() < 0.9
            else ""
        )
        if headline and self._style in MARKUP_STYLES[:2] and rng.random() < 0.6:
            headline = f"<header>{headline}{self._block('p', 3, 8, 0.3)}</header>"
        if self._style == "flat" or rng.random() < 0.5:
            return headline + self._body(12)
        num_sections = (
            rng.choice([1, 2, 3, 4])
            if "<h1>" in headline or self._style in MARKUP_STYLES[:2]
            else 1
        )
        sections = "".join(
            self._section(12 // num_sections) for _ in range(num_sections)
        )
        after = (
            rng.choice([self._inset(), self._inset(), self._furniture("menu")])
            for _ in range(rng.randint(0, 4))
        )
        return headline + sections + "".join(after)

    def _section(self, max_parts: int) -> str:
        heading = (
            self._block("h2", 1, 6, is_main=True) if self._rng.random() < 0.7 else ""
        )
        return f"<section{self._anchor()}>{heading}{self._body(max_parts)}</section>"

    def _body(self, max_parts: int) -> str:
        rng = self._rng
        parts = [
            self._block(
                "p",
                *rng.choice([(1, 20), (20, self._longest), (55, 160)]),
                is_main=True,
            )
        ]
        weights = {
            "prose": 10,
            "short": 4,
            "cited": 1,
            "heading": 2,
            "list": 1,
            "loose": 1,
            "links": 1,
            "inset": 2,
        }
        for kind in rng.choices(
            list(weights), list(weights.values()), k=rng.randint(0, max_parts)
        ):
            match kind:
                case "prose":
                    link_density = rng.choice([0, 0, 0.1, 0.3])
                    parts.append(
                        self._block(
                            "p",
                            self._longest // 8,
                            self._longest,
                            link_density,
                            is_main=True,
                        )
                    )
                case "short":
                    parts.append(
                        self._block(
                            rng.choice(["p", "p", "blockquote"]), 1, 14, is_main=True
                        )
                    )
                case "cited":
                    parts.append(
                        self._block("p", 6, 30, rng.uniform(0.4, 1), is_main=True)
                    )
                case "heading":
                    attribute = rng.choice(
                        [self._anchor(), self._anchor(), ' id="discussion"']
                    )
                    parts.append(
                        self._block(
                            rng.choice(["h2", "h3"]) + attribute, 1, 8, is_main=True
                        )
                    )
                    parts.append(self._block("p", 8, self._longest, is_main=True))
                case "list":
                    parts.append(
                        f"<ul>{self._several('li', 1, 20, rng.choice([0, 0, 0.4]), is_main=True)}</ul>"
                    )
                case "loose":
                    parts.append(
                        self._block("div", 1, 120, rng.choice([0, 0.2]), is_main=True)
                    )
                case "links":
                    parts.append(self._furniture("menu"))
                case "inset":
                    parts.append(self._inset())
        return "".join(parts)
