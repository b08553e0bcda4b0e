"""Test main text extraction on layouts unseen by the decision tree. All pages are synthetic."""

import pytest
from pyspark.sql.functions import col, inline, lit

from tests.llm.corpora import create_docs_df
from topicstream.llm.main_text import (
    train_default_tree,
    extract_main_text,
    extract_page_blocks,
    train_tree,
)

LONG_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town stood in water. "
    * 3
)
ARTICLE = [
    "Flood in town",
    LONG_PARAGRAPH.strip(),
    "It was cold.",
    LONG_PARAGRAPH.upper().strip(),
    "End.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{line}</p>" for line in ARTICLE[1:])
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
READER_COMMENT = (
    "<p>I remember the last one well, and nobody did anything about the dykes then.</p>"
)
COOKIE_NOTICE = "We use cookies to make this site work and to count its visitors."

LAYOUTS = {
    "semantic": (
        f"<header>The Gazette{MENU}</header><main><article>{BODY}"
        f'<section id="comments"><article>{READER_COMMENT * 9}</article></section></article>'
        f"<aside>{READER_COMMENT}</aside></main><footer>{COOKIE_NOTICE}</footer>"
    ),
    "named": (
        f'<body class="has-sidebar"><div class=cookie-bar>{COOKIE_NOTICE}</div><div id="nav">{MENU}</div>'
        f'<div class="post-body">{BODY}<div class="ad">Buy boots today</div></div>'
        f'<div class="comment">{READER_COMMENT}</div><form><p>Leave a reply<button>Send</button></form>'
    ),
    "unnamed": (
        f'<div class="a1">{COOKIE_NOTICE}</div><div>{MENU}</div><div><div class="b2">{BODY}</div>'
        f"<div>{f'<div><div>Reader</div>{READER_COMMENT}</div>' * 8}</div></div><div>{COOKIE_NOTICE}</div>"
    ),
    "table": (
        f"<TABLE><TR><TD>{MENU}<TD>{'<BR><BR>'.join(ARTICLE)}<TD>Boots half price</TABLE>"
        "<center>All rights reserved</center>"
    ),
    "boxes as paragraphs": (
        f"<div>{MENU}</div><div>{''.join(f'<div>{line}</div>' for line in ARTICLE)}</div>"
    ),
    "teasers": f"<article>{BODY}</article><div>{f'<article>{READER_COMMENT}</article>' * 3}</div>",
    "comments after": f"<article>{BODY}<h2>3 Comments</h2>{READER_COMMENT * 3}</article>",
    "links after": f"<article>{BODY}<h3>More</h3>{MENU}</article>",
    "subject in the class": f'{MENU}<article class="post category-social tag-ads">{BODY}</article>',
    "data attributes": f'{MENU}<div data-id="ad-7" data-role="share">{BODY}</div>',
    "fields without a form": f"<article>{BODY}<fieldset>{READER_COMMENT}</fieldset></article>",
    "page-wide form": f'<form><div>{MENU}</div><div id="content">{BODY}</div></form>',
}


def extract(spark, pages, tree=None):
    pages_df = create_docs_df(
        spark, list(enumerate(pages)), "page_id bigint, html string"
    )
    texts_df = pages_df.select(
        extract_main_text(col("html"), tree or train_default_tree())
    )
    return [text for (text,) in texts_df.collect()]


def test_extracts_only_article_text_from_every_layout(spark):
    actual = dict(zip(LAYOUTS, extract(spark, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE))


def test_strips_markup_and_decodes_html_entities(spark):
    cases = {
        '<title>t</title><script>if (a<b) s="</p>x"</script><p>one</p><!-- <p>c</p> -->': "one",
        "<p> a\n\t<b>b</b>old 1 < 2 </p>": "a bold 1 < 2",
        "<p>&amp;lt; &#233;&#x1F600; &eacute;</p>": "&lt; é😀 é",
        "<p title='a>b'>un<i>closed<br>line<p>next<style>p{}": "unclosed line\nnext",
        f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}</footer>": "",
        "<details><summary>why</summary>because</details>": "why\nbecause",
        "just text": "just text",
        "": "",
        None: "",
    }
    assert dict(zip(cases, extract(spark, cases))) == cases


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    pages = [
        "<p>a few words" * 30_000,
        "<div>" * 50_000 + "deep",
        "<p>start</p>" + "<a " * 100_000,
    ]
    assert extract(spark, pages) == [
        "\n".join(["a few words"] * 30_000),
        "deep",
        "start",
    ]


@pytest.mark.parametrize("copies", [0, 3])
def test_returns_one_text_per_input_row(spark, copies):
    assert extract(spark, ["<p>same</p>"] * copies) == ["same"] * copies


def test_tree_learns_adjacent_block_rule_from_labels(spark):
    page = '<p>drop it<p><a href="/">a link</a><p>keep it<p>drop it<p>drop it' * 3
    blocks_df = spark.range(1).select(inline(extract_page_blocks(lit(page))))
    tree = train_tree(blocks_df.withColumn("is_content", col("text") == "keep it"))
    assert tree.feature == "previous_link_density"
    assert extract(spark, ['<p>no<p><a href="/">go</a><p>after it'], tree) == [
        "after it"
    ]
