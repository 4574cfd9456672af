"""Synthetic training pages for unlabelled corpora: known articles wrapped in common site layouts.

The words are filler, since the extractor uses only structure and lengths. A page marks its
sections with HTML5 tags, class names or neither, and some names are misleading, as on real sites.
"""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner.llm.dom import CUE_KEYWORDS
from almoner.llm.tasks import with_arrow_columns

# Semantic HTML5 tag for each section role that has one.
_SECTION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_layout_examples(
    spark: SparkSession, n_pages: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate a deterministic DataFrame of pages with ``html`` and ``main_text`` columns."""

    def generate_batch(page_ids):
        return zip(
            *(generate_page(f"{seed} {page_id}") for page_id in page_ids.to_pylist())
        )

    ids_df = spark.range(n_pages, numPartitions=1 + n_pages // 200)
    schema = "html STRING, main_text STRING"
    return with_arrow_columns(
        ids_df, col("id").cast("string"), schema, generate_batch
    ).drop("id")


def generate_page(seed: str) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, seed: str):
        self.random = random.Random(seed)
        self.namer = random.Random(f"names {seed}")
        self.naming = self.pick("tags", "classes", "mixed", "none")
        containers = ["article", "article", "main"] * (self.naming in ("tags", "mixed"))
        containers += [f'div class="{self.pick(*CUE_KEYWORDS["content"].split())}"'] * 2
        self.holder = "div" if self.naming == "none" else self.pick("div", *containers)
        self.heading = self.pick("h1", "h1", "h1", "h1", "h2", "")
        # Without semantic markup or an h1, the article is identifiable only as the longest text.
        self.is_marked = self.naming != "none" or self.heading == "h1"
        self.longest_block = self.pick(3, 12, 60, 150) if self.is_marked else 150
        self.unnamed_share = 0.0
        self.main_blocks: list[str] = []

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, factory, min_count: int, max_count: int, separator: str = "") -> str:
        return separator.join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int, stem: str = "x") -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join([stem * self.random.randint(3, 7)] * count)

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link(max_words), 2, 7, self.pick(" ", " | "))
        return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 1, 6)}</ul>"

    def prose(self, min_words: int, max_words: int) -> str:
        tag = self.pick("p", "p", "div", "span")
        return f"<{tag}>{self.words(min_words, max_words)}</{tag}>"

    def subject(self, probability: float = 0.3) -> str:
        """Randomly return an id or class with a misleading boilerplate cue, for article markup."""
        cue = self.namer.choice(" ".join(list(CUE_KEYWORDS.values())[1:]).split())
        attribute = self.namer.choice(["id", "id", "class"])
        return f' {attribute}="{cue}-matters"' * (self.namer.random() < probability)

    def part(self, role: str, inner_html: str) -> str:
        naming = self.pick("tags", "classes") if self.naming == "mixed" else self.naming
        if (
            naming == "none"
            or "<h1>" not in inner_html
            and self.chance(self.unnamed_share)
        ):
            return f"<div>{inner_html}</div>"
        if naming == "tags" and role in _SECTION_TAGS:
            return f"<{_SECTION_TAGS[role]}>{inner_html}</{_SECTION_TAGS[role]}>"
        css_class = self.pick(*CUE_KEYWORDS[role].split())
        css_class = self.pick(
            css_class,
            css_class,
            f"site-{css_class}",
            f"{css_class}-content",
            f"main {css_class}",
        )
        if self.namer.random() < 0.2 and (
            role == "links" or not inner_html.startswith("<h")
        ):
            css_class += "-teal"
        tag = self.pick(
            "div", "div", "div", "section", "aside" if role != "header" else "div"
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def frame(self, role: str) -> str:
        """Generate a boilerplate (non-article) section for the given role."""
        max_words = self.pick(10, 30, 120) if self.is_marked else 10
        heading = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.4)
        if role == "menu":
            inner_html = self.links()
        elif role == "links":
            inner_html = heading + self.links(8)
        elif role == "header":
            # Without semantic markup, an h1 site name above a tagline looks like a short article.
            tag = self.pick("div", "p", "h2" if self.naming == "none" else "h1")
            inner_html = f"<{tag}>{self.pick(self.link(), self.words(1, 4))}</{tag}>"
            inner_html += self.pick("", self.prose(2, 12)) + self.pick(
                "", self.frame("menu")
            )
        elif role == "form":
            inner_html = (
                self.pick("", self.prose(3, max_words))
                + f"<label>{self.words(1, 4)}</label><input>"
            )
        elif role == "comments":
            inner_html = heading + self.some(self.comment, 1, 6)
        elif self.chance(0.5):
            inner_html = f"{self.words(1, max_words)} {self.pick('', self.link())}"
        else:
            inner_html = heading + self.some(lambda: self.prose(2, max_words), 1, 3)
            teaser_tag = (
                "div" if self.naming == "none" or self.unnamed_share else "article"
            )
            inner_html += self.pick(
                "",
                self.links(6),
                f"<{teaser_tag}>{self.prose(3, max_words)}</{teaser_tag}>",
            )
        return self.part(role, inner_html)

    def comment(self) -> str:
        body = self.some(lambda: self.prose(2, 150 if self.is_marked else 25), 1, 2)
        if not self.is_marked:
            return f"<div><div>{self.link()} {self.words(1, 2)}</div>{body}{self.link(1)}</div>"
        tags = ["div", "li"]
        if self.naming != "none" and not self.unnamed_share:
            tags += ['div class="comment"', 'div class="text"', "article"]
        tag = self.pick(*tags)
        author = self.pick("", self.link(), self.prose(1, 3))
        return f"<{tag}>{author}{body}</{tag.split()[0]}>"

    def frames(self, **role_probs: float) -> str:
        sections = [
            self.frame(role) for role, prob in role_probs.items() if self.chance(prob)
        ]
        if self.chance(0.3):
            self.random.shuffle(sections)
        return "".join(sections)

    def said(self, min_words: int, max_words: int) -> str:
        """Generate and record a main-text block, randomly adding inline markup or a link."""
        words = self.words(min_words, max(min_words, max_words), stem="m").split()
        self.main_blocks.append(" ".join(words))
        if self.chance(0.3):
            tag = self.pick("a", "a", "b", "em")
            start = self.random.randrange(len(words))
            words[start] = f"<{tag}>{words[start]}"
            words[min(start + self.random.randrange(5), len(words) - 1)] += f"</{tag}>"
        return " ".join(words)

    def passage(self, tag: str) -> str:
        min_words = 1 if self.is_marked else 12
        max_words = self.longest_block
        kind = self.pick(
            *["plain"] * 12, "heading", "list", "quote", "table", "other", "frame"
        )
        if kind == "heading":
            return f"<h2{self.subject()}>{self.said(1, 8)}</h2>"
        if kind == "list":
            return f"<ul>{self.some(lambda: f'<li>{self.said(1, 20)}</li>', 2, 5)}</ul>"
        if kind == "quote":
            return f"<blockquote>{self.pick('', '<p>')}{self.said(3, max_words)}</blockquote>"
        if kind == "table":
            cells = self.some(
                lambda: f"<td>{self.said(1, 3)}<td>{self.said(1, 5)}", 1, 3, "<tr>"
            )
            return f"<table><tr>{cells}</table>"
        if kind == "other":
            template = self.pick(
                "<pre>{}</pre>", "<figure><img><figcaption>{}</figcaption></figure>"
            )
            return template.format(self.said(2, 20))
        if kind == "frame":
            roles = ["advert", "advert", "links", "form", "sidebar", "notice", "menu"]
            return self.frame("links" if self.naming == "none" else self.pick(*roles))
        return f"<{tag}>{self.said(min_words, max_words)}</{tag}>"

    def article(self) -> str:
        container = self.holder
        heading = self.heading
        min_words = 1 if self.is_marked else 30
        title = heading and f"<{heading}>{self.said(1, 12)}</{heading}>"
        if title and self.chance(0.25):
            wrapper_tag = (
                "div" if container == "div" else self.pick("div", "header", "header")
            )
            title = f"<{wrapper_tag}>{title}</{wrapper_tag}>"
        tag = self.pick("p", "p", "p", "p", "div")

        def build_section() -> str:
            first_block = f"<{tag}>{self.said(min_words, self.longest_block)}</{tag}>"
            return first_block + self.some(
                lambda: self.passage(tag), 0, self.pick(1, 4, 8, 20)
            )

        def build_titled_section() -> str:
            wrapper_tag = self.pick("section", "section", "div")
            heading_tag = self.pick("h2", "h2", "h3")
            inner_html = (
                f"<{heading_tag}>{self.said(1, 6)}</{heading_tag}>{build_section()}"
            )
            return f"<{wrapper_tag}{self.subject(0.5)}>{inner_html}</{wrapper_tag}>"

        if self.chance(0.08):
            body = self.said(30, 300)
        elif self.holder != "div" and self.namer.random() < 0.25:
            body = self.some(build_section, 0, 1) + self.some(
                build_titled_section, 1, 3
            )
        elif self.chance(0.15):
            body = self.some(lambda: f"<section>{build_section()}</section>", 2, 3)
        else:
            body = self.pick("{}", "{}", "<div>{}</div>").format(build_section())
        if self.naming != "none":
            body += self.frames(links=0.15, footer=0.1, comments=0.1)
        prefix = ""
        if container == "article" and heading == "h1" and self.namer.random() < 0.2:
            prefix = title.replace("header>", "div>")
            title = ""
        opening_tag = container + self.subject() * (container == "article")
        return f"{prefix}<{opening_tag}>{title}{body}</{container.split()[0]}>"

    def page(self) -> str:
        if self.chance(0.04):
            return self.some(lambda: f"<p>{self.said(1, 60)}</p>", 0, 4) or self.said(
                1, 100
            )
        main_column = (
            self.article() if self.naming == "none" or self.chance(0.95) else ""
        )
        if main_column and (self.holder != "div" or self.heading == "h1"):
            self.unnamed_share = self.pick(0, 0, 0.5)
        main_column += self.frames(links=0.2, comments=0.35, form=0.1)
        if self.chance(0.3):
            container = (
                "div"
                if self.naming == "none"
                else self.pick("div", "main", 'div id="main"')
            )
            main_column = f"<{container}>{self.frames(menu=0.3)}{main_column}</{container.split()[0]}>"
        columns = [
            self.frames(sidebar=0.2),
            main_column,
            self.frames(sidebar=0.3, advert=0.1),
        ]
        layouts = ["{}{}{}"] * 4 + [
            "<div>{}{}{}</div>",
            "<table><tr><td>{}<td>{}<td>{}</table>",
        ]
        layouts += ['<div class="with-sidebar">{}{}{}</div>'] * ("<h1>" in main_column)
        top = self.frames(notice=0.25, header=0.6, menu=0.6, advert=0.35, form=0.1)
        bottom = self.frames(advert=0.15, footer=0.85, notice=0.15)
        body = top + self.pick(*layouts).format(*columns) + bottom
        return self.pick(
            *["{}"] * 6, "<div><div>{}</div></div>", "<form>{}</form>"
        ).format(body)
