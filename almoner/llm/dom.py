"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Tag names and keywords in class, id and role attributes that indicate an element's purpose.
CUE_KEYWORDS = {
    "content": "article main content post entry story text prose body",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc skip",
    "header": "header masthead topbar logo branding",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side widget widgets complementary rail",
    "notice": "dialog alert notice cookie cookies consent gdpr popup modal overlay banner paywall",
    "advert": "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo",
    "form": "form search login signup newsletter subscribe",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "links": "related recommended popular trending share sharing social tags",
}
_WORD_TO_CUE = {
    word: 1 << n
    for n, words in enumerate(CUE_KEYWORDS.values())
    for word in words.split()
}
_CONTENT_CUE = _WORD_TO_CUE["content"]

# Words that only describe position or structure. A cue combined with any other word, as in
# "side-effects", may describe the text's topic, so it is downgraded to a *hint* (a weak signal).
QUALIFIERS = """site page global primary secondary top bottom left right inner outer inline sticky
    mobile desktop has with is js wp area bar block box col column container item items link links
    list panel section slot unit wrap wrapper button buttons reader user posts articles stories"""
_QUALIFIERS = set(QUALIFIERS.split())
# Names with these prefixes label an article's topic, so their cues are ignored.
_TAXONOMY_WORDS = {"tag", "category", "topic"}
# An id matching its heading is also only a hint, unless it is an implausible article section title.
_NON_SECTION_WORDS = set(
    "comment comments replies related advertisement newsletter sidebar".split()
)

# Node kinds and their tags.
NODE_KINDS = {
    "text": "#text",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre address figcaption caption summary legend",
    "item": "li dt dd",
    "cell": "td th",
    "list": "ul ol dl menu table thead tbody tfoot tr",
    "quote": "blockquote figure details",
    "article": "article main",
    "box": "#root div section header footer nav aside form fieldset dialog center hgroup search",
}
_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {"p", "pre", "li", "dt", "dd", *_HEADING_TAGS}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TRANSPARENT_TAGS = {"html", "head", "body"}
_NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search
    for tag in (
        "iframe",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}
# Open blocks that each start tag implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["tr", "tbody", "tfoot"], {"td", "th", "tr"}),
    **dict.fromkeys(["p", *_HEADING_TAGS], _HEADING_TAGS),
}

_next_markup = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
).search
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to eight digits: already out of Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _AttributeFeatures(NamedTuple):
    """Features parsed from an element's attributes. Id cues depend on the heading that follows."""

    cues: int = 0
    hints: int = 0
    id_cues: int = 0
    id_words: tuple[str, ...] = ()
    hidden: bool = False


class DomForest:
    """The nodes of multiple pages, stored as parallel lists in document order (pre-order)."""

    def __init__(self):
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.texts: list[str] = []
        # Per node: kind, cues, hints, depth, and its own text length, link length and tag count.
        self.figures: list[list[int]] = []

    def add_page(self, page: str) -> None:
        self.roots.append(len(self.parents))
        _PageParser(self).read(page)


class _PageParser:
    def __init__(self, forest: DomForest):
        self.forest = forest
        self.open: list[tuple[str, bool, bool]] = []
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[tuple[str, int]] = []
        self.pieces: list[str] = []
        self.without_text: list[tuple[int, _AttributeFeatures]] = []
        self.n_hiding = self.n_linked = self.n_tags = 0

    def read(self, page: str) -> None:
        self._push("#root", is_block=True)
        pos = 0
        while markup := _next_markup(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _END_OF_RAW_TEXT:
                self._start(tag, attributes)
            elif not _is_self_closing(attributes):
                pos = _END_OF_RAW_TEXT[tag](page, pos).start()
        self._text(page[pos:])
        self._end("#root")

    def _text(self, text: str) -> None:
        if not self.n_hiding:
            sanitized = _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
            self.pieces.append(html.unescape(sanitized))
            if self.open_tags.get("a"):
                self.n_linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _TRANSPARENT_TAGS:
            self.n_tags += tag in _VOID_TAGS
            if tag == "br":
                self._text(" ")
            elif tag == "hr":
                self._end_block_of_text()
            return
        features = _parse_attributes(attributes) if attributes else _AttributeFeatures()
        is_block = tag in _TAG_TO_KIND
        if is_block:
            while (
                enclosing := self.blocks[-1][0]
            ) == "p" or enclosing in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(enclosing)
            if tag in _WORD_TO_CUE:
                features = features._replace(cues=features.cues | _WORD_TO_CUE[tag])
        elif _is_self_closing(attributes) and tag != "a":
            return
        else:
            if tag == "a":
                self._end("a")
            # Outside prose, an inline element with cues (e.g. an ad) is classified as its own block.
            if (
                features.cues | features.hints | features.id_cues
            ) & ~_CONTENT_CUE or "-" in tag:
                is_block = (
                    self.blocks[-1][0] not in _PROSE_TAGS and not self._within_text()
                )
            self.n_tags += 1
        self._push(tag, is_block, features)

    def _within_text(self) -> bool:
        return any(not piece.isspace() for piece in self.pieces)

    def _push(
        self,
        tag: str,
        is_block: bool,
        features: _AttributeFeatures = _AttributeFeatures(),
    ) -> None:
        if is_block:
            self._end_block_of_text()
            self.blocks.append(
                (
                    tag,
                    self._add_node(
                        _TAG_TO_KIND.get(tag, len(NODE_KINDS) - 1), features
                    ),
                )
            )
            if features.id_cues:
                self.without_text.append((self.blocks[-1][1], features))
        is_hidden = features.hidden or tag in _NON_TEXT_TAGS
        self.open.append((tag, is_block, is_hidden))
        self.open_tags[tag] += 1
        self.n_hiding += is_hidden

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self.blocks[-1][0] in _HEADING_TAGS:
            tag = self.blocks[-1][0]
        if not self.open_tags.get(tag):
            if tag == "p":
                self._end_block_of_text()
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_block, is_hidden = self.open.pop()
            self.open_tags[closed_tag] -= 1
            self.n_hiding -= is_hidden
            if is_block:
                self._end_block_of_text()
                self.forest.ends[self.blocks.pop()[1]] = len(self.forest.ends)

    def _end_block_of_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self._add_node(
                    0,
                    _AttributeFeatures(),
                    text,
                    min(self.n_linked, len(text)),
                    self.n_tags,
                )
                self._hold_ids_against(text)
            self.pieces.clear()
        self.n_linked = self.n_tags = 0

    def _hold_ids_against(self, first_text: str) -> None:
        while self.without_text:
            node, features = self.without_text.pop()
            if (
                self.blocks[-1][0] in _HEADING_TAGS
                and _split_identifier(first_text) == features.id_words
            ):
                self.forest.figures[node][1:3] = (
                    features.cues,
                    features.hints | features.id_cues,
                )

    def _add_node(
        self, kind: int, features: _AttributeFeatures, text="", n_link_chars=0, n_tags=1
    ) -> int:
        forest, node = self.forest, len(self.forest.ends)
        forest.parents.append(self.blocks[-1][1] if self.blocks else node)
        forest.ends.append(node + 1)
        forest.texts.append(text)
        cues = features.cues | features.id_cues
        forest.figures.append(
            [
                kind,
                cues,
                features.hints,
                len(self.blocks),
                len(text),
                n_link_chars,
                n_tags,
            ]
        )
        return node


def _parse_attributes(attributes: str) -> _AttributeFeatures:
    cues, hints, id_cues, id_words, hidden = _AttributeFeatures()
    for attribute, *value_groups in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        value = "".join(value_groups)
        names = value.split() if attribute in ("class", "role", "itemprop") else []
        for words in map(
            _split_identifier, [value] if attribute in ("id", "aria-label") else names
        ):
            cue_mask = sum({_WORD_TO_CUE.get(word, 0) for word in words})
            if not cue_mask or words[0] in _TAXONOMY_WORDS:
                continue
            cues |= cue_mask & _CONTENT_CUE
            if not all(word in _WORD_TO_CUE or word in _QUALIFIERS for word in words):
                hints |= cue_mask & ~_CONTENT_CUE
            elif attribute == "id" and _NON_SECTION_WORDS.isdisjoint(words):
                id_cues = cue_mask & ~_CONTENT_CUE
                id_words = words
            else:
                cues |= cue_mask
        if (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            hidden = True
    return _AttributeFeatures(cues, hints, id_cues, id_words, hidden)


def _split_identifier(name: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in _NAME_WORD.findall(name))


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends with a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and not any(
        a[3] for a in _ATTRIBUTE.findall(attributes)[-1:]
    )
