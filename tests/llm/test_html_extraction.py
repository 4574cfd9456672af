"""Tests for HTML main-text extraction. All inline pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from almoner.llm import jobs
from almoner.llm.boosting import fit_trees
from almoner.llm.dom import DomForest
from almoner.llm.html_extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from almoner.llm.layouts import generate_page, generate_layout_examples
from almoner.llm.tables import SCHEMAS, read_table
from tests.llm.support import LONG_TEXT, prose
from tests.support import assert_same_rows, collect_sorted_tuples, write_table

TITLE = "A new bridge"
FIRST = prose(1, 70)
SECOND = prose(2, 45)
CHATTER = prose(3, 90)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/s>Sport</a></ul>"

SITES = {
    "html5": f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        </article><section id="comments"><article><p>{CHATTER}</article></section></main>
        <aside><p>{CHATTER}</aside><footer>All rights reserved.</footer>""",
    "class names": f"""<div class="cookie-bar">We use cookies on this site.</div><div id="topNav">
        {LINKS}</div><div class="wrap has-sidebar"><div class="post-body">{BODY}</div>
        <div class="sidebar"><p>{CHATTER}</div></div>
        <div class="comment-list"><p>{CHATTER}</div>""",
    "frame inside the article": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot">Buy two and get a third one free</div><aside>{LINKS}</aside>
        <p>{SECOND}</p><form><p>Sign up for our letters.</p><button>Go</button></form>
        <footer>Filed under bridges</footer><div class="comments"><p>{CHATTER}</div></article>""",
    "no names": f"""<div class="c1">{LINKS}</div><div class="c2"><div class="c3">{BODY}</div>
        <div class="c4"><h3>More</h3>{LINKS}</div></div><div class="c5">Made in 2018</div>""",
    "no names, wordy frame": f"""<div>{LINKS}</div><div>{prose(4, 25)}</div><div><div>{BODY}</div>
        <div><p>{CHATTER}</p></div></div><div><h3>Said</h3><div><p>{prose(5, 40)}</p></div>
        <div><p>{prose(6, 30)}</p></div></div><div>{prose(7, 12)}</div>""",
    "unknown names": f"""<div class="kopf">{prose(4, 15)}</div><article>{BODY}</article>
        <div class="leserbriefe"><p>{CHATTER}</p><p>{prose(5, 60)}</p></div>""",
    "table layout": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td>{BODY}
        <tr><td><a href=/>Imprint</a> 2018</table>""",
    "one form around all": f"<form><nav>{LINKS}</nav><div id=content>{BODY}</div></form>",
    "roles": f"""<div role="banner">The Daily</div><div role="main">{BODY}</div>
        <div role="complementary"><p>{CHATTER}</div><div role="contentinfo">Imprint</div>""",
    "bare": BODY,
    "bare between frame": f"<nav>{LINKS}</nav>{BODY}<footer><p>{CHATTER}</p></footer>",
}


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(generate_layout_examples(spark))


def extract_text_blocks(page):
    forest = DomForest()
    forest.add_page(page)
    return list(filter(None, forest.texts))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a &amp;lt; b&nbsp;&#x43;\n\td&copy; </p>", ["a &lt; b C d©"]),
        ("<p>in<b>line<br>break<p>next</i></b> one", ["inline break", "next one"]),
        (
            "<div>before<p>inner</p>after<hr>last</div>",
            ["before", "inner", "after", "last"],
        ),
        ('<script>x("</p>")</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            '<p title="a > b" hidden>no</p><P>1 < 2 <span style="display: none">no</span>',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "<svg><path/><text>no</text></svg><select><option>no</select>yes<p class='cut",
            ["yes"],
        ),
        (
            '<script data-base=/js/>var secret=1;</script><script src="a?b=c"/>yes',
            ["yes"],
        ),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"], id="long references"
        ),
    ],
)
def test_parses_html_into_plain_text_blocks(page, blocks):
    assert extract_text_blocks(page) == blocks


@pytest.mark.parametrize("site", SITES)
def test_extracts_only_article_from_handwritten_pages(trees, site):
    assert predict_main_texts([SITES[site]], trees)[0].split("\n\n") == [
        TITLE,
        FIRST,
        SECOND,
    ]


def test_job_keeps_content_sections_with_boilerplate_like_names(spark, tmp_path):
    def make_article_case(attribute, heading, trailing_html=""):
        section = f"<section {attribute}><h2>{heading}</h2><p>{SECOND}</p></section>"
        page = (
            f"<article><h1>{TITLE}</h1><p>{FIRST}</p>{section}{trailing_html}</article>"
        )
        return f"<nav>{LINKS}</nav>{page}", [TITLE, FIRST, heading, SECOND]

    slugs = """side-effects related-work social-history cookie-recipes menu-design ad-hoc-networks
        header-files comments-from-critics Navigation_at_sea searchAlgorithms discussion legal"""
    cases = [
        make_article_case(f'id="{slug}"', re.sub("[-_]", " ", slug))
        for slug in slugs.split()
    ]
    cases += [
        make_article_case(attr, "History")
        for attr in ('id="side-effects"', 'class="popular-culture"')
    ]
    boilerplate = [
        f'<section id="comments"><h2>Comments</h2><p>{CHATTER}</p></section>',
        f'<div class="related-reading"><h2>Read on</h2>{LINKS}</div>',
        '<div id="div-gpt-ad-17">Buy two and get a third one free</div>',
    ]
    cases += [
        make_article_case('id="history"', "History", snippet) for snippet in boilerplate
    ]
    paragraphs = f"<p>{FIRST}</p><p>{SECOND}</p>"
    all_blocks = [TITLE, FIRST, SECOND]
    cases += [
        (
            f'<h1>{TITLE}</h1><article class="post tag-social">{paragraphs}</article>',
            all_blocks,
        ),
        (
            f'<h1>{TITLE}</h1><article class="legal-affairs">{paragraphs}</article>',
            all_blocks,
        ),
        (
            f'<main><p>{FIRST}<h2 id="form">Form</h2><p>{SECOND}</main>',
            [FIRST, "Form", SECOND],
        ),
    ]
    rows = [(page_id, None, page) for page_id, (page, _) in enumerate(cases)]
    write_table(tmp_path / "pages.parquet", SCHEMAS["pages"], rows)
    texts = ["\n\n".join(blocks) for _, blocks in cases]
    expected = [(page_id, None, text, len(text)) for page_id, text in enumerate(texts)]
    assert_same_rows(collect_sorted_tuples(jobs.page_texts(spark, tmp_path)), expected)


def test_exact_match_rate_on_holdout_layouts(trees):
    pages, expected = zip(*(generate_page(f"held out {i}") for i in range(400)))
    assert (
        np.mean(np.array(predict_main_texts(pages, trees)) == np.array(expected))
        >= 0.95
    )


def test_extracts_article_from_every_sample_page(spark, sample, trees):
    def get_article_text(page):
        inner_html = re.sub(
            "<b>|<br>", " ", "".join(re.findall("(?s)<article>(.*)</article>", page))
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    actual = collect_sorted_tuples(
        extract_main_text(read_table(spark, sample, "pages"), trees), "html", "text"
    )
    assert actual and all(text == get_article_text(page or "") for page, text in actual)


def test_handles_edge_case_pages(cluttered, frame, trees):
    paragraphs = [f"Paragraph {i} of many." for i in range(20_000)]
    expected_by_page = {
        None: "",
        "": "",
        "<": "<",
        f"<nav>{LINKS}</nav><footer>Imprint</footer>": "",
        f"<article><p>{LONG_TEXT}": LONG_TEXT,
        f"<article><p>{'<p>'.join(paragraphs)}": "\n\n".join(paragraphs),
        "<div>" * 5000 + f"<article><p>{FIRST}": FIRST,
    }
    rows = [(None, None, page) for page in expected_by_page] * 2
    extracted_df = extract_main_text(
        cluttered(SCHEMAS["pages"], rows), trees, name="words"
    )
    assert_same_rows(
        collect_sorted_tuples(extracted_df, "html", "words"),
        [*expected_by_page.items()] * 2,
    )
    assert extract_main_text(frame(SCHEMAS["pages"], []), trees).isEmpty()


def test_decode_finds_optimal_ancestor_closed_selection():
    rng = random.Random(1)
    for _ in range(100):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        log_odds = [rng.gauss() for _ in parents]
        masks = product([False, True], repeat=len(parents))
        valid_masks = [
            m
            for m in masks
            if all(m[parent] >= selected for selected, parent in zip(m, parents))
        ]
        assert tuple(decode(parents, log_odds)) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000), np.float32)
    labels = (features[0] > 0.25) ^ (features[1] > features[2])
    model = fit_trees(features[:, :3000], labels[:3000], n_trees=60)
    assert np.mean((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.93
