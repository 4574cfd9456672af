"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each element and text block contains article content.
Classifying nodes independently could keep a paragraph but drop its container, so decoding finds the
most likely labelling of the whole page in which every kept node's parent is also kept.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from almoner.llm.boosting import BoostedTrees, fit_trees
from almoner.llm.dom import DomForest
from almoner.llm.node_features import compute_node_features
from almoner.llm.sampling import bounded_sample
from almoner.llm.tasks import (
    SLICE_BYTES,
    Columns,
    flat_map_rows,
    build_list_array,
    clean_text_column,
    with_arrow_columns,
)

BLOCK_SEPARATOR = "\n\n"


def fit_extractor(labelled_pages: DataFrame, max_nodes: int = 80_000) -> BoostedTrees:
    """Train the node classifier on pages with ``html`` and ``main_text`` columns.

    See ``layouts.generate_layout_examples`` for suitable input. Pages are parsed on the executors,
    and a deterministic sample of up to ``max_nodes`` nodes is collected to the driver.
    """
    pages = labelled_pages.select(
        clean_text_column("html").alias("html"),
        clean_text_column("main_text").alias("main_text"),
    )
    schema = "page BIGINT, node BIGINT, features ARRAY<FLOAT>, kept BOOLEAN"
    nodes = flat_map_rows(
        pages.withColumn("page", xxhash64("html")), schema, _label_nodes
    )
    sample = bounded_sample(nodes, max_nodes, "page", "node").toArrow()
    if not len(sample):
        raise ValueError("there are no labelled pages to learn from")
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return fit_trees(np.ascontiguousarray(feature_matrix.T), sample["kept"].to_numpy())


def extract_main_text(
    pages: DataFrame, trees: BoostedTrees, html_column: str = "html", name: str = "text"
) -> DataFrame:
    """Add or replace a column with the article text extracted from each page's full HTML.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order with a blank line. Line break elements count as whitespace.
    Scripts, styles, controls and hidden elements are always excluded.

    Null or empty HTML and pages without an article yield an empty string. Unclosed or unmatched
    tags are tolerated, and ties (zero log-odds) drop the node. Duplicate rows get identical results,
    and empty input returns an empty DataFrame.
    """
    return with_arrow_columns(
        pages,
        clean_text_column(html_column),
        f"`{name}` STRING",
        lambda values: [predict_main_texts(values.to_pylist(), trees)],
        slice_bytes=SLICE_BYTES // 4,
    )


def predict_main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    forest = DomForest()
    for page in pages:
        forest.add_page(page.removeprefix("\ufeff"))
    keep_mask = decode(
        forest.parents, trees.log_odds(compute_node_features(forest)).tolist()
    )
    texts = [text * keep for text, keep in zip(forest.texts, keep_mask)]
    blocks_by_page = (texts[root : forest.ends[root]] for root in forest.roots)
    return [BLOCK_SEPARATOR.join(filter(None, blocks)) for blocks in blocks_by_page]


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log-odds while keeping each kept node's parent.

    A root is its own parent.
    """
    subtree_scores = list(log_odds)
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def _label_nodes(page: pa.StructScalar) -> Columns:
    forest = DomForest()
    forest.add_page(page["html"].as_py())
    main_blocks = set(page["main_text"].as_py().split(BLOCK_SEPARATOR)) - {""}
    cumulative_matches = np.cumsum(
        [False, *(text in main_blocks for text in forest.texts)]
    )
    labels = cumulative_matches[forest.ends] > cumulative_matches[:-1]
    features = compute_node_features(forest)
    feature_vectors = build_list_array(
        features.T.ravel(), [len(features)] * len(labels)
    )
    return (
        np.full(len(labels), page["page"].as_py()),
        np.arange(len(labels)),
        feature_vectors,
        labels,
    )
