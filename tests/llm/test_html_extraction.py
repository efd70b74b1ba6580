"""Tests for main text extraction, using synthetic pages with known article content."""

import random
import time

import pytest

from tallymill.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import generate_text, sorted_rows

LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{links}</nav></header><div class='ad'>{short}</div>"
        "<main><article>{title}{body}</article><section id=comments>{comments}</section></main>"
        "<aside><p>{long}</p></aside><footer><p>{long}</p></footer>"
    ),
    "named_divs": (
        "<div class='page sidebar-right'><div id='topMenu'>{links}</div>"
        "<div class='cookie-notice'><p>{long}</p></div>"
        "<div class='post category-ads'>{title}<div class='entry'>{body}"
        "<div class='share-box'>{short}</div></div></div>"
        "<div class='sidebar'><p>{short}</p></div></div><div class=footer>{short}</div>"
    ),
    "nameless_divs": (
        "<div class=qa>{links}</div><div class=qb>{short}</div><div class=qc>{title}{body}</div>"
        "<div class=qd>{comments}</div><div class=qe><p>{long}</p></div>"
    ),
    "bare_divs": (
        "<div>{links}</div><div>{short}</div><div>{title}{body}</div>"
        "<div>{comments}</div><div><p>{short}</p></div>"
    ),
    "comments_beside_the_text": (
        "{links}<div class=qa>{title}<div class=qb>{body}</div><div>{comments}</div></div>"
    ),
    "comments_within_the_article": "<article>{title}{body}<div>{comments}</div></article>",
    "labelled_wrapper": (
        "<div class=sidebar-left>{title}{body}</div><div class=comments>{comments}</div>"
        "<form><p>{long}<p>{long}<p>{long}</form>"
    ),
    "title_apart": (
        "<article><header>{title}<p>By someone</p></header><div class=text>{body}</div>"
        "<form><label>{short}</label></form><div class=comments>{comments}</div></article>"
        "<div><article><h2>Other</h2><p>{long}</p></article></div>"
    ),
    "header_in_a_plain_container": (
        "<div><header><h1>Site</h1>{links}</header><div class=post><header>{title}<p>By someone</p>"
        "</header>{body}</div></div>"
    ),
    "teasers_alike": (
        "<article>{title}{body}</article><article><h2>Next</h2><p>{short}</p></article>"
    ),
    "table": (
        "<TABLE><TR><TD COLSPAN=2>{short}<TR><TD>{links}<TD>{title}{body}"
        "<TR><TD COLSPAN=2>{short}</TABLE>"
    ),
    "page_in_a_form": "<form><div>{links}</div><div id=content>{title}{body}</div></form>",
    "flat": "{links}{title}{body}<div hidden><p>{long}</p></div><footer>{short}</footer>",
}


def generate_single_line_text(rng, length):
    return " ".join(generate_text(rng, length).split())


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("paragraphs", [1, 3, 40])
def test_extracts_full_article_without_boilerplate(layout, paragraphs):
    rng = random.Random(paragraphs)
    texts = [
        generate_single_line_text(rng, rng.randint(30, 80)) for _ in range(paragraphs)
    ]
    body = "".join(f"<p>{text}</p>\n" for text in texts) + (
        "<h2>Part two</h2><p class=note>Yes.<ul><li>one<li>two <b>more</b></ul>"
        "<blockquote><p>Quoted</p></blockquote><table><tr><td>1<td>2</table>"
        '<p>See <a href="/x">this long report</a>.</p>'
    )
    comments = "".join(
        f"<div><b>Reader</b><p>{generate_single_line_text(rng, 60)}</p></div>"
        for _ in range(8)
    )
    page = "<!DOCTYPE html><html><head><title>Tab</title></head><body>" + LAYOUTS[
        layout
    ].format(
        links=LINKS,
        title="<h1>The title</h1>",
        body=body,
        comments=comments,
        short=generate_single_line_text(rng, 12),
        long=generate_single_line_text(rng, 70),
    )
    trailing_blocks = [
        "Part two",
        "Yes.",
        "one",
        "two more",
        "Quoted",
        "1",
        "2",
        "See this long report.",
    ]
    assert main_text(page).split("\n\n") == ["The title", *texts, *trailing_blocks]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><p>{}</div><div class=ad>Buy.</div><div><p>{}<p>{}<p>{}<p>{}</div>",
        "<div class=a><h1>{}</h1><p>{}<p>{}<p>{}<p>{}</div><div>Buy.</div><div class=a><p>{}</div>",
        "<div><h1>{}</h1>" + "<div>{}</div>" * 5 + "</div><div>Buy.</div>",
        "<div><h1>{}</h1></div><div>{}<p>{}<p>{}<p>{}</p>{}</div><div>Buy.</div>",
        "<main><h1>{}</h1><section><p>{}<p>{}<p>{}<p>{}</section><section><p>{}</main>Buy.",
    ],
    ids=[
        "after_a_lead",
        "around_an_advert",
        "in_wrappers",
        "below_the_title",
        "in_sections",
    ],
)
def test_extracts_article_split_across_containers(layout):
    rng = random.Random(14)
    texts = [
        "The title",
        *(generate_single_line_text(rng, 50) for _ in range(4)),
        "The end.",
    ]
    assert main_text(layout.format(*texts)).split("\n\n") == texts


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<h2 id=related-work>Related work</h2>", "Related work"),
        ("<h2 class=section-header>Method</h2>", "Method"),
    ],
    ids=["comment_in_a_listing", "anchor_of_a_heading", "class_of_a_heading"],
)
def test_content_classes_and_ids_are_not_treated_as_boilerplate_markers(part, text):
    lead = generate_single_line_text(random.Random(18), 60)
    page = f"{LINKS}<div><h1>The title</h1><p>{lead}</p>{part}<p>The end.</p></div>"
    assert main_text(page).split("\n\n") == ["The title", lead, text, "The end."]


def test_text_ratios_identify_article_without_title_or_markers():
    rng = random.Random(12)
    texts = [generate_single_line_text(rng, 60) for _ in range(6)]
    teasers = "".join(
        f"<div><p>{generate_single_line_text(rng, 25)}</p></div>" for _ in range(10)
    )
    page = f"<div>{teasers}</div><div><p>{'<p>'.join(texts)}</div><div>{generate_single_line_text(rng, 15)}</div>"
    assert main_text(page).split("\n\n") == texts


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain text", "plain text"),
        (
            "<p>a &amp;lt; &eacute;&#233;&#x1F642; &nosuch; b&nbsp;c",
            "a &lt; éé🙂 &nosuch; b c",
        ),
        ("<p> a\n\t b<br>c<i>d</i> </p><p> </p><p>e", "a b cd\n\ne"),
        ("<p><b>open<br><p>next</p></span></div>", "open\n\nnext"),
        ("<p>1 < 2 > 0<p title='a>b' data-x=\"<p>\">c", "1 < 2 > 0\n\nc"),
        ('<p>a<script>var t="</p>";</script><style>p{}</style><!-- <p>no -->b', "ab"),
        (
            "<p>a<button>Buy</button><svg><text>x</text></svg><span style='display: none'>y",
            "a",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept<a href='cut", "kept"),
        ("<p>&#" + "9" * 5_000 + "; &#xD800;", "\ufffd \ufffd"),
        ("<nav>only a menu</nav>", ""),
        ("<h1><a href=x>Linked title</a></h1><p>Text.", "Linked title\n\nText."),
    ],
    ids=range(12),
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>a, b.", "<b>", "<a ", "<!--", "</p>", '<a b="', "<", "<div><h1>t</h1>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_random_markup_yields_nonempty_whitespace_normalized_blocks():
    rng = random.Random(16)
    tags = "div p h1 h2 article main section header nav form ul li table tr td a b br svg".split()
    fragments = [*(f"<{tag}>" for tag in tags), *(f"</{tag}>" for tag in tags)]
    fragments += [
        "<a href=x>",
        "<div class=a>",
        "<div class=ad>",
        *["Word. ", "more, " * 30, " "] * 6,
    ]
    for _ in range(3_000):
        text = main_text("".join(rng.choices(fragments, k=rng.randint(0, 40))))
        blocks = text.split("\n\n") if text else []
        assert all(block and block == " ".join(block.split()) for block in blocks)


def test_preserves_rows_and_passthrough_columns(table):
    long_text = "Word, " * 200_000 + "end."
    rows = [
        (1, "<p>é🙂", "old"),
        (1, "<p>é🙂", "old"),
        (None, None, None),
        (2, long_text, ""),
    ]
    result_df = extract_main_text(
        table("page_id long, html string, text string", *rows)
    )
    expected = [
        (1, "é🙂", 2),
        (1, "é🙂", 2),
        (None, "", 0),
        (2, long_text, len(long_text)),
    ]
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_empty_input_returns_no_rows(table):
    assert extract_main_text(table("html string")).collect() == []
