"""Tests for HTML main-text extraction. The pages are synthetic, and some are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.html_extraction import extract_main_text, main_text
from holdfast.sources.tables import create_local_table
from tests.llm.support import make_dirty_table

FIRST_PARAGRAPH = "The river rose all night, and by morning the lower town was cut off. Nobody, it seems, had been warned."
SECOND_PARAGRAPH = "Boats came at noon; they took the children first, then the old, and at last the mayor. He said little."
EXPECTED_BLOCKS = [
    "Flood",
    FIRST_PARAGRAPH,
    "Rescue",
    "Yes.",
    "blankets",
    "soup",
    SECOND_PARAGRAPH,
]
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>Rescue</h2><p>Yes.</p><ul><li>blankets<li>soup</ul><p class=last>{SECOND_PARAGRAPH}</p>"
MENU = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
AD_TEXT = "Buy now, pay later. Offer ends soon!"
COMMENTS = f"<div><b>Reader</b><p>{'I disagree, strongly. ' * 30}</p></div>" * 5
HEADLINE = "<h1>Flood</h1>"
TEXT = BODY.removeprefix("<h1>Flood</h1>")
ARTICLE_LIKE_COMMENTS = (
    f"<div><b>Reader</b><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p></div>" * 8
)

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{BODY}</article><aside><p>{AD_TEXT}"
    f"</aside><section id=comments>{COMMENTS}</section></main><footer>{AD_TEXT}</footer>",
    "named": f"<div class='page has-sidebar'><div id=siteHeader>{AD_TEXT}</div><div class=cookie-notice>{AD_TEXT * 9}</div>"
    f"<div class=post>{BODY}<div class=ad>{AD_TEXT}</div></div><div class=comment-list>{COMMENTS}</div></div>",
    "nameless": f"<div class=x>{MENU}</div><div class=y>{AD_TEXT}</div><div class=z>{BODY}</div>"
    f"<div class=w><h3>More</h3>{MENU}</div><div class=v><p>© Daily, 2020.</p></div>",
    "numbered": f"<div class=c1><p>{AD_TEXT}</p></div><div class=c2>{BODY}</div><div class=c3><p>© Daily.</p></div>",
    "table": f"<table><tr><td colspan=2>Daily<tr><td>{MENU}{AD_TEXT}<td>{BODY}<tr><td>© Daily</table>",
    "one form": f"<form><div>{MENU}</div><div>{BODY}<form><label>Mail</label><button>Go</button></form></div></form>",
    "unmarked comments": f"<article>{BODY}</article><div>{COMMENTS}</div>",
    "nameless comments": f"<div>{MENU}</div><div>{BODY}</div><div>{ARTICLE_LIKE_COMMENTS}</div><div>{AD_TEXT}</div>",
    "misnamed frame": f"<div class='page comments-open'><div class=sidebar>{AD_TEXT}</div><div>{BODY}</div></div>",
    "long sidebar": f"<div>{BODY}</div><div id=sidebar>{f'<p>{AD_TEXT * 5}' * 5}</div>",
    "own header": f"<article><header>{HEADLINE}<p>By A. Writer</p></header>{TEXT}",
    "hidden": f"<div>{BODY}<p hidden>{AD_TEXT}</p><span style='display: none'>{AD_TEXT}</span>{MENU}</div>",
    "headline beside the text": f"{MENU}<div class=a>{HEADLINE}<div class=b>{TEXT}</div></div><div>{AD_TEXT}</div>",
    "wrapped headline": f"{MENU}<div class=a><div class=t>{HEADLINE}</div><div class=b>{TEXT}</div></div>",
    "headline before the article": f"<div>{HEADLINE}<article>{TEXT}</article></div>",
    "named own header": f"<div class=post-header>{HEADLINE}</div><div class=post-content>{TEXT}</div>",
    "deep own header": f"<article><header><div class=wrap><h2>Flood</h2>{MENU}</div></header>{TEXT}</article>",
    "nameless own header": f"{MENU}<div><header>{HEADLINE}</header>{TEXT}</div>",
    "site name as heading": f"<div class=t><h1>Daily</h1></div>{MENU}<div class=a><h2>Flood</h2>{TEXT}</div>",
    "frame named sidebar": f"<div class=sidebar-right><div><h2>Flood</h2>{TEXT}</div></div><footer>{AD_TEXT}</footer>",
    "inline adverts": f"<article>{BODY}<span class=ad>{AD_TEXT}</span><ins class=adsbygoogle>{AD_TEXT}</ins></article>",
    "loose form fields": f"<article>{BODY}<div><label>Your mail</label><input></div></article>",
    "custom elements": f"<site-header>{AD_TEXT}</site-header><cookie-banner><p>{AD_TEXT}</cookie-banner>{BODY}",
    "comments as articles": f"<article>{BODY}<section><h2>Talk</h2>{f'<article><p>{FIRST_PARAGRAPH}</article>' * 3}</section>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Flood</title><style>p{margin:0}</style><script>x='</p><p>no'</script></head>"
    assert (
        main_text(f"{head}<body><!-- <p>{AD_TEXT} -->{LAYOUTS[layout]}</body>").split(
            "\n\n"
        )
        == EXPECTED_BLOCKS
    )


@pytest.mark.parametrize(
    ("article", "blocks"),
    [
        (f"<div class=part><p>{FIRST_PARAGRAPH}</p></div>" * 9, [FIRST_PARAGRAPH] * 9),
        (
            f"<p>{FIRST_PARAGRAPH}<div class=code><div><pre>x = 1</pre></div></div><p>{SECOND_PARAGRAPH}",
            [FIRST_PARAGRAPH, "x = 1", SECOND_PARAGRAPH],
        ),
        (
            f"<article><div class=lead>Wet.</div><div class=b>{f'<p>{FIRST_PARAGRAPH}' * 9}</article>",
            ["Wet.", *[FIRST_PARAGRAPH] * 9],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<h2 id=search-and-rescue>Search</h2><p>{SECOND_PARAGRAPH}",
            [FIRST_PARAGRAPH, "Search", SECOND_PARAGRAPH],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<h2>The end</h2>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH, "The end"],
        ),
    ],
    ids=[
        "wrapped paragraphs",
        "wrapped code",
        "lead",
        "anchored heading",
        "closing heading",
    ],
)
def test_preserves_all_article_blocks_regardless_of_markup(article, blocks):
    page = f"<title>Sun | Flood</title><div><h1>Sun</h1></div>{MENU}<div class=a>{HEADLINE}{article}</div>"
    assert main_text(f"{page}<div class=c>{AD_TEXT}</div>").split("\n\n") == [
        "Flood",
        *blocks,
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;&nbsp;&#233;\n\t<b>bo</b>ld<br>end &amp;amp; </p>",
            "a&b <i> é bold end &amp;",
        ),
        ("<div>One, two.<br> <br>Three, four.</div>", "One, two.\n\nThree, four."),
        (f"<div>{AD_TEXT}</div><article><h1>A</h1><p><b>B.<br></article>", "A\n\nB."),
        (f"<nav>{MENU}</nav><article></article><footer>{AD_TEXT}", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<![bogus]><p>kept &#" + "9" * 5000 + ";</div></p></p>", "kept �"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "breaks",
        "short article",
        "no article",
        "plain",
        "broken",
        "deep",
    ],
)
def test_normalises_text_and_handles_malformed_markup(html, text):
    assert main_text(html) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / p div h1 td li a br script header <!-- --> <! [ &# ; x ' =".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_returns_stripped_text(fragments):
    assert main_text("".join(fragments)) == main_text("".join(fragments)).strip()


def test_extracts_full_text_per_row_and_preserves_other_columns(spark):
    rows = [
        (1, "u", "<p>\U0001f600 é</p>"),
        (2, None, None),
        (3, "u", ""),
        (4, "u", f"<p>{FIRST_PARAGRAPH}</p>" * 5000),
    ]
    pages_df = make_dirty_table(
        create_local_table(spark, rows, "page_id bigint, url string, html string"),
        "page_id",
    )
    actual = extract_main_text(pages_df.withColumn("text", F.lit("stale"))).collect()
    assert len(actual) == 9
    assert {(row.page_id or 1, row.n_chars, row.score) for row in actual} == {
        (page_id, length, "extra")
        for page_id, length in enumerate(
            [3, 0, 0, 5000 * (len(FIRST_PARAGRAPH) + 2) - 2], 1
        )
    }
    assert extract_main_text(pages_df.limit(0)).count() == 0
