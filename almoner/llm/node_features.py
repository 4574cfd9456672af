"""Vectorized extraction of model features for every DOM node in a batch of pages."""

import numpy as np

from almoner.llm.dom import CUE_KEYWORDS, NODE_KINDS, DomForest


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a matrix of shape (n_features, n_nodes). All features are language-independent."""
    builder = _NodeFeatureBuilder(forest)
    features = [
        *builder.markup(),
        *builder.densities(),
        *builder.siblings(),
        *builder.surroundings(),
    ]
    return np.array(features, np.float32)


class _NodeFeatureBuilder:
    def __init__(self, forest: DomForest):
        self.parent = np.array(forest.parents)
        self.end = np.array(forest.ends)
        self.own = np.arange(len(self.parent))
        self.roots = np.array(forest.roots)
        self.page = np.searchsorted(self.roots, self.own, "right") - 1
        self.root = self.roots[self.page]
        node_stats = np.array(forest.figures).T
        self.kind, cues, hints, self.depth, self.own_chars, link_chars, tags = (
            node_stats
        )
        self.is_a = {name: self.kind == kind for kind, name in enumerate(NODE_KINDS)}
        self.chars, self.tags = self.below(self.own_chars), self.below(tags)
        self.own_prose = self.own_chars - link_chars
        self.prose = self.below(self.own_prose)
        self.link_density = 1 - _safe_ratio(self.prose, self.chars)
        self.page_share = _safe_ratio(self.prose, self.prose[self.root])
        self.hinted = hints > 0
        self.subject_like = (
            self.hinted & (self.link_density < 0.5) & self.is_built_like_prose(cues)
        )
        cues = cues | hints * ~self.subject_like
        self.cued = {name: cues >> bit & 1 > 0 for bit, name in enumerate(CUE_KEYWORDS)}
        self.framing = cues >> 1 > 0

    def is_built_like_prose(self, cues: np.ndarray) -> np.ndarray:
        """Flag nodes that start with a heading or are an article, a quote or the main content."""
        text_nodes = np.flatnonzero(self.is_a["text"])
        first_text = np.r_[text_nodes, 0][text_nodes.searchsorted(self.own)]
        starts_with_heading = self.is_a["heading"][self.parent[first_text]] & (
            first_text < self.end
        )
        is_content = (cues == 1) & (self.page_share > 0.5)
        return (
            starts_with_heading | self.is_a["article"] | self.is_a["quote"] | is_content
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.end] - prefix_sums[self.own]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(self.own))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, or its root if there is none."""
        ancestor = np.where(mask, self.own, self.parent)
        while (ancestor != ancestor[ancestor]).any():
            ancestor = ancestor[ancestor]
        return ancestor

    def within(self, mask: np.ndarray) -> np.ndarray:
        return mask[self.nearest(mask)]

    def page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.page]

    def relations(self, mask: np.ndarray) -> list[np.ndarray]:
        """Flag nodes inside a ``mask`` node, containing one, or elsewhere on a page with one."""
        inside = self.within(mask)
        contains = self.below(mask) > 0
        return [inside, contains, self.page_max(mask) & ~inside & ~contains]

    def markup(self) -> list[np.ndarray]:
        """Return tag, attribute-token and depth features for each node and its ancestors."""
        kinds = self.is_a.values()
        cues = self.cued.values()
        inherited = [kind[self.parent] for kind in kinds] + [
            self.within(cue) for cue in cues
        ]
        hints = [self.hinted, self.subject_like, self.within(self.subject_like)]
        return [*kinds, *cues, self.framing, self.depth, *inherited, *hints]

    def densities(self) -> list[np.ndarray]:
        n_blocks = self.below(self.is_a["text"])
        node_ratios = [
            self.link_density,
            self.page_share,
            _safe_ratio(self.chars, self.tags),
        ]
        grandparent = self.parent[self.parent]
        ancestor_ratios = [
            values[ancestor]
            for values in node_ratios
            for ancestor in (self.parent, grandparent)
        ]
        return [
            self.chars,
            n_blocks,
            _safe_ratio(self.chars, n_blocks),
            *node_ratios,
            *ancestor_ratios,
        ]

    def siblings(self) -> list[np.ndarray]:
        n_siblings = self.of_children(np.ones(len(self.own)))[self.parent]
        parent_kind_key = self.parent * len(NODE_KINDS) + self.kind
        n_same_kind = np.bincount(parent_kind_key)[parent_kind_key]
        n_paragraphs = self.of_children(self.is_a["paragraph"])[self.parent]
        share = _safe_ratio(self.chars, self.chars[self.parent])
        return [
            n_siblings,
            _safe_ratio(n_same_kind, n_siblings),
            _safe_ratio(n_paragraphs, n_siblings),
            share,
            share * n_siblings,
        ]

    def surroundings(self) -> list[np.ndarray]:
        """Return position features relative to the page's boilerplate, title and densest node."""
        has_title = self.below(self.is_a["title"]) > 0
        heading_chars = self.below(
            self.chars * (self.is_a["title"] | self.is_a["heading"])
        )
        has_content_cue = self.cued["content"] & ~self.framing
        # A wrapper around a whole article is not boilerplate, even with a name like "with-sidebar".
        wraps_article = (
            has_title & (self.chars > 2 * heading_chars) & ~self.cued["header"]
        )
        wraps_page = (self.below(self.framing) > 1) & (
            self.chars == self.chars[self.root]
        )
        is_boilerplate = self.framing & ~wraps_article & ~wraps_page
        nearest_boilerplate = self.nearest(is_boilerplate)
        in_boilerplate = self.within(is_boilerplate)
        is_content = has_content_cue & ~in_boilerplate
        is_article = self.is_a["article"] & ~in_boilerplate

        main_prose = self.own_prose * ~in_boilerplate
        container = self.nearest(
            self.is_a["box"] | self.is_a["article"] | self.is_a["cell"]
        )
        container_prose = np.bincount(container, main_prose, len(self.own))
        container_prose += self.of_children(
            container_prose * (self.below(self.is_a["text"]) == 1)
        )
        is_densest = (container_prose == self.page_max(container_prose)) & (
            container_prose > 0
        )
        is_main_title = self.is_a["title"] & ~in_boilerplate
        main_share = _safe_ratio(
            self.below(main_prose), self.below(main_prose)[self.root]
        )
        title_ancestor, densest_ancestor = (
            self.nearest(self.below(x) > 0) for x in (is_main_title, is_densest)
        )
        char_offset = np.cumsum(self.own_chars) - self.own_chars
        is_title_section = np.isin(
            self.own, self.nearest(self.chars > heading_chars)[is_main_title]
        )
        # A lower-level heading is the article's title if no other text separates the two.
        gap = self.page_max(char_offset * is_densest) - char_offset - self.chars
        is_lead_heading = self.is_a["heading"] & (gap == 0) & ~in_boilerplate
        landmarks = (
            is_content,
            is_article,
            is_densest,
            is_main_title,
            is_title_section,
            is_lead_heading,
        )
        return [
            is_boilerplate,
            in_boilerplate,
            self.page_share[nearest_boilerplate],
            has_title[nearest_boilerplate] & in_boilerplate,
            self.within(is_content)[nearest_boilerplate],
            self.within(is_article)[nearest_boilerplate],
            self.within(is_boilerplate & ~self.cued["header"]),
            has_title,
            main_share,
            main_share[self.nearest(is_content)],
            _safe_ratio(container_prose, self.page_max(container_prose))[container],
            self.link_density[container],
            *(
                relation
                for landmark in landmarks
                for relation in self.relations(landmark)
            ),
            self.page_max(self.depth * is_main_title) - self.depth[title_ancestor],
            self.page_max(self.depth * is_densest) - self.depth[densest_ancestor],
            self.depth - self.depth[densest_ancestor],
            self.link_density[densest_ancestor],
            self.end <= self.page_max(self.own * is_main_title),
            _safe_ratio(char_offset - char_offset[self.root], self.chars[self.root]),
        ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
