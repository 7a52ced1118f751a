import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.extraction import (
    find_max_score_region,
    fit_weights,
    label_pages_from_markup,
    extract_main_text,
)
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import collect_by_key

# Synthetic test pages and text.
_rng = random.Random(5)
TITLE = prose(_rng, 1)
FIRST = prose(_rng, 6)
SECOND = prose(_rng, 5)
LAST = "The end."
ARTICLE = f"{TITLE} {FIRST} {SECOND} {LAST}"
UNRELATED_TEXT = prose(_rng, 3)
MENU = "<ul>" + '<li><a href="/x">Menu entry</a></li>' * 6 + "</ul>"
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p>\n<p>{SECOND}<p>{LAST}</p>"
PLAIN_BODY = BODY.replace("h1>", "h2>")
COMMENTS_HTML = (
    f"<div><span>Reader</span><p>{UNRELATED_TEXT}</p><a href=#>Reply</a></div>" * 4
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside><p>{UNRELATED_TEXT}</aside><footer>{UNRELATED_TEXT}</footer>",
    "named boxes": f'<div id="cookieNotice">{UNRELATED_TEXT}</div><div class="post has-sidebar">{BODY}</div>'
    f'<div class="comment-list">{f"<p>{UNRELATED_TEXT}</p>" * 20}</div>',
    "nameless boxes": f"<div>{MENU}</div><div>We use cookies to serve you.</div><div>{BODY}</div>"
    f"<div>{COMMENTS_HTML}</div><div><h3>About</h3><p>{UNRELATED_TEXT}</p></div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}<br>{FIRST}<br><br>{SECOND}<br>{LAST}<td>{UNRELATED_TEXT}"
    "</table>",
    "furniture inside": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>"
    f'<div class="ad">{UNRELATED_TEXT}</div><p hidden>{UNRELATED_TEXT}<p>{SECOND}</p><aside>{MENU * 9}</aside>'
    f"<script>let a = '</p>';</script><!-- <p>{UNRELATED_TEXT} --><p>{LAST}<article>{UNRELATED_TEXT}</article>",
    "a box per paragraph": f"{MENU}<div><h1>{TITLE}</h1><div><p>{FIRST}</p></div>"
    f"<div>{SECOND}</div><section><p>{LAST}</p><hr></section></div><div>{COMMENTS_HTML}</div>",
    "named parts": f'<div class="story"><div><h2>{TITLE}</h2><p>{FIRST}</p></div>'
    f"<div><p>{SECOND}</p><p>{LAST}</p></div></div><div>{UNRELATED_TEXT}</div>",
    "form around all": f"<form><nav>{MENU}</nav><div>{BODY}</div><button>Send</button></form>",
    "form around all, no headline": f"<div id=main><form><nav>{MENU}</nav>"
    f"<div class=content>{PLAIN_BODY}</div></form></div><footer><div class=content>{UNRELATED_TEXT}",
    "layout named after its sidebar": f'<div class="content-sidebar-wrap"><article>{PLAIN_BODY}'
    f"</article><div class=sidebar>{UNRELATED_TEXT}</div></div>",
    "long sidebar": f"<article>{PLAIN_BODY}</article>"
    f"<div class=sidebar><div class=content>{f'<p>{UNRELATED_TEXT}' * 40}</div></div>",
    "header left open": f"<header>{MENU}<article>{PLAIN_BODY}</article><footer>{UNRELATED_TEXT}</footer>",
    "open for comments": f'<article class="post comments-open">{PLAIN_BODY}</article>{UNRELATED_TEXT}',
    "one long remark": f"<article>{BODY}</article><div><p>{f'{UNRELATED_TEXT} ' * 9}</p></div>",
    "loose text behind it": f"<article>{BODY}</article>{f'{UNRELATED_TEXT} ' * 9}",
    "comments as articles": f"<div>{PLAIN_BODY}</div>"
    f"<div id=comments>{f'<article>{UNRELATED_TEXT}</article>' * 20}</div>",
    "teasers as articles": f"<div>{BODY}</div><div><article><a href=x>Read this</a> now</article>",
    "comments under a heading": f"<div>{BODY}</div>"
    f"<section><h3>9 Comments</h3>{f'<div><p>{UNRELATED_TEXT * 9}</p></div>' * 9}</section>",
    "comments in German": f"<div>{BODY}</div><div id=kommentare><p>{UNRELATED_TEXT * 30}</div>",
    "more text beside the main element": f"<main>{BODY}</main><div><p>{UNRELATED_TEXT * 30}</div>",
    "more text beside the content": f"<div id=content>{PLAIN_BODY}</div><div><p>{UNRELATED_TEXT * 30}</div>",
    "subject among the classes": f'{MENU}<article class="post social-media">{PLAIN_BODY}</article>',
    "lesser title in a header": f"<article><header><h2>{TITLE}</h2></header><p>{FIRST}</p>"
    f'<div aria-hidden="true">{UNRELATED_TEXT}</div><p>{SECOND}<p>{LAST}</article>',
}


def extract_main_texts(spark, pages, weights=None):
    pages_df = with_conflicting_columns(
        create_local_df(spark, enumerate(pages), "no int, html string"), "text"
    )
    extracted_df = pages_df.select(
        "no", extract_main_text("html", weights or fit_weights()).alias("main")
    )
    return [row.main for row in sorted(extracted_df.collect())]


@pytest.mark.parametrize("learned", [False, True])
def test_extracts_article_from_every_layout(spark, tiny_data, learned):
    labelled_df = (
        label_pages_from_markup(read_table(spark, tiny_data, "pages"))
        if learned
        else None
    )
    results = extract_main_texts(spark, LAYOUTS.values(), fit_weights(labelled_df))
    texts = {name: result.text for name, result in zip(LAYOUTS, results)}
    assert texts == dict.fromkeys(LAYOUTS, ARTICLE)


@pytest.mark.parametrize("element", ["article", "div"])
def test_embedded_tables_and_headings_do_not_truncate_text(spark, element):
    table = f"<table>{'<tr><td>north</td><td></td><td>12</td></tr>' * 200}</table>"
    page = f"{MENU}<{element}><p>{FIRST}</p>{table}<h2>Comments</h2><p>{SECOND}</p></{element}>"
    assert (
        extract_main_texts(spark, [page])[0].text
        == f"{FIRST} {'north 12 ' * 200}Comments {SECOND}"
    )


def test_handles_html_edge_cases(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{UNRELATED_TEXT}": "",
        f"<div>{MENU}</div>": "",
        "<article><a href=x>One link</a></article>": "One link",
        f"<form><p>{UNRELATED_TEXT}</form><footer><div class=content>{UNRELATED_TEXT * 3}": "",
        "no markup, and 1 < 2": "no markup, and 1 < 2",
        "<P TITLE='a>b'>un<B>broken</B>\n &lt;b&gt; &amp;amp; &#233;&#x1F600;</P>": (
            "unbroken <b> &amp; é😀"
        ),
        '<h2 id="related-work">Work</h2><pre><i class="comment"># why</i></pre>': "Work # why",
        "<p>cut off <a href='": "cut off",
        f"<p>huge &#{'9' * 5000};": "huge \ufffd",
        "<div>" * 50_000 + "deep": "deep",
        "<a <" * 100_000: "",
        "<p>many words" * 100_000: " ".join(["many words"] * 100_000),
    }
    assert [result.text for result in extract_main_texts(spark, cases)] == list(
        cases.values()
    )
    assert extract_main_texts(spark, []) == []


def test_region_offsets_locate_text_in_html(spark):
    page = LAYOUTS["semantic"]
    (result,) = extract_main_texts(spark, [page])
    assert page[result.start :].startswith(TITLE) and page[: result.stop].endswith(LAST)


def test_labelled_pages_change_weights_and_extracted_text(spark):
    page = (
        f"<div><p>{FIRST}</p><p>{SECOND}</p></div><div><div><p>{TITLE}</p></div></div>"
    )
    rows = [(page, 0, len(page))] * 200 + [(None, 0, 1), (page, None, None)]
    schema = "html string, content_start int, content_stop int"
    weights = fit_weights(
        with_conflicting_columns(create_local_df(spark, rows, schema), "zone")
    )
    assert all(
        (weight > 0) == kind.endswith("word") for (_, kind), weight in weights.items()
    )
    assert extract_main_texts(spark, [page])[0].text == f"{FIRST} {SECOND}"
    assert (
        extract_main_texts(spark, [page], weights)[0].text
        == f"{FIRST} {SECOND} {TITLE}"
    )
    assert (
        fit_weights(label_pages_from_markup(create_local_df(spark, [], schema)))
        == fit_weights()
    )


def test_duplicate_pages_do_not_inflate_labelled_sample(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "id", "'<article>One text.</article>' AS html"
    )
    assert (
        50
        < label_pages_from_markup(duplicates_df, max_pages=100, id_cols=["id"]).count()
        < 150
    )


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_score_region_is_maximum_sum_subarray(scores):
    spans = [
        (start, stop) for stop in range(len(scores) + 1) for start in range(stop + 1)
    ]
    assert sum(scores[i] for i in find_max_score_region(scores)) == max(
        sum(scores[a:b]) for a, b in spans
    )


def test_query_returns_article_text_for_each_page(spark, small_data):
    actual = collect_by_key(queries.page_texts(spark, small_data), "page_id")
    pages = read_table(spark, small_data, "pages").collect()
    assert len(actual) == len(pages)
    for page in pages:
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))
