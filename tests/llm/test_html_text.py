"""Tests that extraction returns the full article without boilerplate across page layouts. All pages are synthetic."""

import math
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.llm import html_text
from gridframe.llm.html_layout import analyze_layout
from gridframe.llm.html_lines import parse_visible_lines
from gridframe.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.llm.corpus import with_extra_columns, random_text, table
from tests.tables import collect_rows

RNG = random.Random(0)
BLOCKS = [
    "A title",
    random_text(RNG, 90),
    "Yes.",
    "No.",
    "Maybe.",
    "Part two",
    random_text(RNG, 60),
    "The end.",
]
BODY = "".join(
    f"<{tag}>{text}</{tag}>" for tag, text in zip("h1 p p p p h2 p p".split(), BLOCKS)
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
    + "</ul>"
)
COMMENT_TEXT = random_text(RNG, 45, "south")
COMMENT_HTML = f'<div><a href="/reader">A reader</a> <span>today</span><p>{COMMENT_TEXT}</p><a href="#">Reply</a></div>'
SIGNED_COMMENT_HTML = f"<b>A reader</b> <span>today</span><p>{COMMENT_TEXT}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}<footer>By us</footer>
        <section id="comments">{COMMENT_HTML * 9}</section></article><aside><p>{COMMENT_TEXT * 9}</p></aside></main>""",
    "named": f"""<div id="top">{LINKS}</div><div class="cookie-bar"><p>{COMMENT_TEXT}</p></div><div class="has-sidebar">
        <div class="post tag-social">{BODY}</div><div class="sideBar"><p>{COMMENT_TEXT * 9}</p></div></div>""",
    "unnamed": f"<div>{LINKS}</div><div>Buy now</div><div>{BODY}</div><div>{COMMENT_HTML * 3}</div><div>Our rights</div>",
    "opaque_names": f"""<div class="k1">{LINKS}</div><div class="k2">{BODY}</div>
        <div class="k3">{COMMENT_HTML.replace("<div>", '<div class="k4">') * 9}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<td>Offer of the day</table><p>Our rights",
    "divs": f"<div>{LINKS}</div><div>{''.join(f'<div>{text}</div>' for text in BLOCKS)}</div><div>Our rights</div>",
    "unclosed": f"<nav>{LINKS}</nav><article>{''.join(f'<p><b>{text}<br>' for text in BLOCKS)}</article><footer>Ours",
    "inside_a_form": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "marked_wrapper": f'<div class="content-sidebar"><article class="comments-open">{BODY}</article></div><p>Ours',
    "bare": f"{LINKS}{BODY}<div><a href='/'>Home</a> | <a href='/'>Imprint</a></div>",
    "sections": f"<div>{LINKS}</div><div><section>{BODY.replace('<h2>', '</section><section><h2>')}</section></div>",
    "parts": f"<div>{LINKS}</div><div><div>{BODY.replace('<h2>', f'</div><div>{LINKS}</div><div><h2>')}</div></div>",
    "wrapped_paragraphs": f"{LINKS}<div>{''.join(f'<div><p>{text}</p></div>' for text in BLOCKS)}</div>",
    "title_outside": f"<div>{LINKS}</div>{BODY.replace('</h1>', '</h1><div>')}</div>",
    "comments_inside": f"<article>{BODY.replace('<h2>', '<div>Buy now</div><h2>')}<div>{COMMENT_HTML * 3}</div></article>",
    "comments_beside": f"<main><div>{BODY}</div><div>{COMMENT_HTML * 3}</div></main>",
    "unlinked_comments": f"<div>{BODY}<div><h3>Your views</h3>{f'<div>{SIGNED_COMMENT_HTML}</div>' * 3}</div></div>",
    "one_unlinked_comment": f"<article>{BODY}<div><h3>Your views</h3><div>{SIGNED_COMMENT_HTML}</div></div></article>",
    "long_listed_thread": f"<div><div>{BODY}</div><div><h3>Your views</h3><ol>{f'<li>{SIGNED_COMMENT_HTML}' * 40}</ol></div></div>",
    "bare_comments": f"<article>{BODY}<h2>Comments (2)</h2><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></article>",
    "headed_links": f"<article>{BODY.replace('<h2>', f'<div><h3>Read on</h3>{LINKS}</div><h2>')}</article>",
    "interrupted": "<article>"
    + BODY.replace(
        "<h2>",
        f'<div class="ad-slot">{COMMENT_TEXT}</div><form>Your mail <input></form>{LINKS}<h2>',
    )
    + f'<p hidden>{COMMENT_TEXT}</p><div style="display: none">{COMMENT_TEXT}</div><noscript>Allow scripts</noscript></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p{margin:0}</style><script>var t="</p>"</script></head>'
    assert extract_page_text(
        f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}"
    ) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            f"<div><p>{COMMENT_TEXT}</p><div><b>Note</b><p>Mind.</p></div><p>End.</p></div>",
            [COMMENT_TEXT, "Note", "Mind.", "End."],
        ),
        (
            f"<h1>Title</h1><div><div>By us</div><p>{COMMENT_TEXT}</p></div>",
            ["Title", "By us", COMMENT_TEXT],
        ),
        (
            f"<article><p>{COMMENT_TEXT}<ol><li>One<p>Cut.<li>Two<p>Fry.</ol>",
            [COMMENT_TEXT, "One", "Cut.", "Two", "Fry."],
        ),
        (
            f"<article><header><h2>Title</h2><div>By us</div></header><p>{COMMENT_TEXT}",
            ["Title", COMMENT_TEXT],
        ),
    ],
    ids=["note", "byline", "steps", "header"],
)
def test_labelled_article_sections_are_not_classified_as_comments(page, blocks):
    assert extract_page_text(page) == "\n\n".join(blocks)


def random_paragraphs(count: int, tag: str = "p") -> str:
    return "".join(
        f"<{tag}>{random_text(RNG, RNG.randint(25, 60))}.</{tag}>" for _ in range(count)
    )


ARTICLES = {
    "lead_and_body": f'<div class="lead">{random_paragraphs(2)}</div><div class="body">{random_paragraphs(3)}</div>',
    "long_lead": f'<div class="lead">{random_paragraphs(6)}</div><div class="body">{random_paragraphs(2)}</div>',
    "sections_named_like_furniture": f"""{random_paragraphs(2)}<section id="related-work"><h2>Before</h2>{random_paragraphs(1)}
        </section><section id="discussion"><h2 id="side-effects">After</h2>{random_paragraphs(2)}</section>""",
    "named_spans": f"""{random_paragraphs(2)}<p>closed at <span class="share-price">41.20</span></p>
        <pre><code><span>x</span> <span class="comment"># why</span></code></pre>""",
    "linked_heading_and_cell": f"""{random_paragraphs(2)}<h2><a href="#two">Two</a></h2>{random_paragraphs(1)}
        <table><tr><td><a href="/a">A</a></td><td>1</td></tr><tr><td><a href="/b">B</a></td><td>2</td></tr></table>""",
    "one_div_among_paragraphs": f"{random_paragraphs(3)}{random_paragraphs(1, 'div')}<div>Indeed.</div>{random_paragraphs(2)}",
    "questions": random_paragraphs(3)
    + f"<div><div>And why?</div>{random_paragraphs(1)}</div>" * 2,
    "long_list_at_the_end": f"{random_paragraphs(1)}<ul>{'<li>item</li>' * 300}</ul>",
}
PAGE_TEMPLATES = {
    "article": f"<nav>{LINKS}</nav><article>{{}}</article><footer>{COMMENT_TEXT}</footer>",
    "div": f"<div>{LINKS}</div><div>{{}}</div><div>Our rights</div>",
    "body": f"<nav>{LINKS}</nav>{{}}<footer>{COMMENT_TEXT}</footer>",
}


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
@pytest.mark.parametrize("article", ARTICLES)
def test_preserves_all_article_blocks(article, frame):
    markup = f"<h1>A title</h1>{ARTICLES[article]}"
    blocks = map(
        str.strip, re.split("<[^>]*>", re.sub("</?(a|span|code)\\b[^>]*>", "", markup))
    )
    assert extract_page_text(
        f"<html><body>{PAGE_TEMPLATES[frame].format(markup)}"
    ) == "\n\n".join(filter(None, blocks))


def reference_main_text(page: str) -> str:
    """Extract the main text with naive implementations of text-to-tag ratio, smoothing, clustering and run selection."""
    lines = parse_visible_lines(page)
    weights, positions, in_core, in_main_container = analyze_layout(lines)
    positions, ratios = (
        np.floor(positions * html_text.STEPS_PER_FLOW) / html_text.STEPS_PER_FLOW,
        [],
    )
    for weight, center in zip(weights, positions):
        kernel = [
            math.exp(-((position - center) ** 2) / 2) * (abs(position - center) <= 3)
            for position in positions
        ]
        smoothing_weights = weights * kernel * [line.chars for line in lines]
        ratios.append(
            weight
            * np.average(
                [line.chars / line.tags for line in lines], weights=smoothing_weights
            )
        )
    scores = np.sqrt(np.minimum(ratios, max(np.extract(in_core, ratios))))

    def sum_squared_errors(threshold):
        upper_cluster = scores[scores >= threshold]
        return (scores[scores < threshold] ** 2).sum() + (
            (upper_cluster - upper_cluster.mean()) ** 2
        ).sum()

    is_content = scores >= min(scores, key=sum_squared_errors)
    runs = [
        list(run)
        for is_content_run, run in groupby(range(len(lines)), is_content.item)
        if is_content_run
    ]
    return "\n\n".join(
        lines[i].text for run in runs if in_main_container[run].any() for i in run
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_matches_reference_implementation(layout):
    assert extract_page_text(LAYOUTS[layout]) == reference_main_text(LAYOUTS[layout])


def test_smoothing_keeps_short_lines_and_threshold_drops_boilerplate(monkeypatch):
    assert (
        extract_page_text(LAYOUTS["unnamed"], sigma=1e-3)
        == f"{BLOCKS[1]}\n\n{BLOCKS[6]}"
    )
    monkeypatch.setattr(html_text, "cluster_threshold", lambda scores: 0)
    assert {"Section number 0", "Buy now", COMMENT_TEXT, "Our rights"} < set(
        extract_page_text(LAYOUTS["unnamed"]).split("\n\n")
    )


def test_decodes_entities_once_and_strips_inline_markup():
    page = """<article><p>  Fish &amp; ch<i>ips</i>,\n\t<a href="/">caf&eacute;</a> &#8364;5<br>&amp;lt; 1 < 2 </p>
        <ul><li>one<li>two</ul><pre>a\n  b</pre></article>"""
    assert (
        extract_page_text(page)
        == "Fish & chips, café €5 &lt; 1 < 2\n\none\n\ntwo\n\na b"
    )


def test_gaussian_smooth_spreads_impulse_and_cluster_threshold_splits_at_gap():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([0.1, 5, 0.4, 4, 0, 6])) == 4


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a <td> <li> <br> <![x <!-- &# &amp < > ' text <svg>".split()
        )
    )
)
def test_malformed_html_returns_trimmed_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_extract_main_text_preserves_rows_and_extra_columns(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<article>" + "<p>some words</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        (4, "plain 🙂"),
        (4, "plain 🙂"),
        (5, nested_html),
        (None, long_html),
    ]
    pages_df = with_extra_columns(
        table(spark, "page_id long, html string", rows),
        "text",
        "url",
        "a.b",
        "twice",
        "twice",
    )
    assert collect_rows(
        extract_main_text(pages_df), "page_id", "url", "left(text, 14)", "n_chars"
    ) == [
        *((page_id, "url", "", 0) for page_id in (1, 2, 3)),
        (4, "url", "plain 🙂", 7),
        (4, "url", "plain 🙂", 7),
        (5, "url", "deep", 4),
        (None, "url", "some words\n\nso", 20_000 * 12 - 2),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
