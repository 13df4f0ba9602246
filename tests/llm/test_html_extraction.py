import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from termgrid.llm.decision_tree import classify, grow_tree
from termgrid.llm.html_blocks import COUNT_FEATURES, extract_text_blocks
from termgrid.llm.html_extraction import (
    extract_labelled_blocks,
    main_text,
    train_block_classifier,
)
from termgrid.llm.labelled_pages import generate_labelled_pages
from termgrid.llm.queries import page_main_text
from tests.llm.support import documents
from tests.support import assert_same_rows, collect_tuples

# The pages below are synthetic test data.
LEAD_PARAGRAPH = (
    "The river rose overnight and the lower town was cleared before dawn, officials said. "
    * 5
    + "Nobody was hurt."
)
BODY_PARAGRAPH = (
    "Engineers expect the water to fall by the weekend if the rain holds off in the hills. "
    * 3
    + "Pumps are ready."
)
ARTICLE = f"<h1>Flood in the valley</h1><p>{LEAD_PARAGRAPH}</p><p>It is over.</p><p>{BODY_PARAGRAPH}</p>"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
COMMENT = "I have lived there for forty years and never saw anything like it, stay safe everyone out there."
LAYOUTS = {
    "elements": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}<aside>Read more on rivers
        </aside></article><section id=comments><article><p>{COMMENT * 9}</article></section></main><footer>Imprint""",
    "classes": f"""<div class="cookieNotice">We use cookies to improve this site.</div><div class="page with-sidebar">
        <div class="post">{ARTICLE}<div class="ad-slot">Buy boots now</div></div>
        <div id="sidebar"><p>{COMMENT}</div></div>""",
    "nested body": f"""<article><header>{ARTICLE.replace("</h1>", "</h1><p>By a reporter</p></header><div>")}</div>
        <form><label>Your address</label><input><button>Send</button></form>
        <footer>Filed under weather</footer></article>""",
    "one large form": f"""<form><div class=menu>{MENU}</div><div id=content>{ARTICLE}</div>
        <div class=footer>Imprint</form>""",
    "bare containers": f"""<div>{MENU}</div><div>{ARTICLE}</div><div><div><p>{COMMENT}</div></div>
        <div>All rights reserved""",
    "long unmarked comments": f"<article>{ARTICLE}</article><div>{f'<p>{COMMENT}' * 40}</div>",
    "bare with long comments": f"<div>{ARTICLE}</div><div>{f'<p>{COMMENT}' * 12}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Cheap flights<tr><td>All rights reserved</table>",
    "nothing else": ARTICLE,
    "no containers": f"{MENU}{ARTICLE}{MENU}<p>All rights reserved",
    "misleading class": f"""<nav>{MENU}</nav><div class="post category-social">{ARTICLE.replace("h1", "h2")}</div>
        <footer>Imprint""",
    "misleading class alone": f"""<div class="post category-social">{ARTICLE.replace("h1", "h2")}</div>""",
    "misleading wrapper": f"""<div class="has-sidebar"><article>{ARTICLE.replace("h1", "h2")}</article></div>""",
    "misleading wrapper with a sidebar": f"""{MENU}<div class="has-sidebar"><article>{ARTICLE.replace("h1", "h2")}
        </article><div class=sidebar><h3>Popular</h3>{MENU}<p>{COMMENT}</div></div><div>Imprint</div>""",
    "wrapped paragraphs": f"""<div>{MENU}</div><div>{ARTICLE.replace("<p>", "<div><p>").replace("</p>", "</div>")}</div>
        <div>All rights reserved</div>""",
    "wrapped headline": f"""{MENU}<div><div>{ARTICLE.replace("</h1>", "</h1></div><div>")}</div></div><p>Imprint""",
    "blog": f"""<div id=page class=site><header class=site-header><p>Daily</p>{MENU}</header><div class=site-content>
        <main><article class="post tag-legal"><header class=entry-header>
        {ARTICLE.replace("</h1>", "</h1></header><div class=entry-content>")}<div class=share-buttons>{MENU}</div></div>
        <footer class=entry-footer>Posted in <a href=/>News</a></footer></article><div class=comments-area>
        <h2>Two thoughts</h2><ol class=comment-list>{f"<li class=comment><article><p>{COMMENT * 9}</article>" * 2}</ol>
        </div></main></div><footer>Imprint</footer></div>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>un<b>bro</b>ken<br>line \n\t end<p>next", ["unbroken line end", "next"]),
        (
            "<P TITLE='a>b'>x &lt;p&gt; &amp;amp; &#233;&#x41; &unknown; 1 < 2</P>",
            ["x <p> &amp; éA &unknown; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>no -->yes<?pi?>',
            ["yes"],
        ),
        (
            "a<svg/>b<svg><text>no</text></svg><div hidden>no</div><span style='display: none'>no</span>",
            ["ab"],
        ),
        (
            "<div>before<div>inner</div>after<hr>last</span></div></div>",
            ["before", "inner", "after", "last"],
        ),
        ("cut <a href='", ["cut"]),
        ("<p><ruby>川<rp>(</rp><rt>かわ</rt><rp>)</rp></ruby>の水", ["川(かわ)の水"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks(page, blocks):
    assert [text for text, _ in extract_text_blocks(page)] == blocks


def test_features_describe_block_and_neighbours():
    blocks = extract_text_blocks(
        "<li><a href=/>one</a><p>a <a href=/>linked</a> word here<p>two words"
    )
    assert blocks[1][1][:6] == (4, 0.25, 1, 1.0, 2, 0.0)


@pytest.mark.parametrize(
    "junk", ["<div>", "<a href=x ", "<!--", "</p>", "<b>x", '<p a="', "<", "<script>"]
)
def test_long_malformed_pages_parse_in_linear_time(junk):
    assert len(extract_text_blocks(junk * 50_000)) <= 1


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(0, 10, (500, 3)).astype(float)
    labels = (features[:, 0] > 6) | (features[:, 2] < 2)
    model = grow_tree(features, labels, depth=2, leaf_cost=0)
    assert [classify(model, row) for row in features] == labels.tolist()


def test_classifier_is_accurate_on_held_out_blocks(spark, tree):
    blocks = collect_tuples(
        extract_labelled_blocks(generate_labelled_pages(spark, pages=200, seed=1))
    )
    assert (
        np.mean([classify(tree, features) == is_main for features, is_main in blocks])
        > 0.97
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_keeps_only_article_blocks(tree, layout):
    main_blocks = [
        text
        for text, features in extract_text_blocks(LAYOUTS[layout])
        if classify(tree, features)
    ]
    assert main_blocks == [
        "Flood in the valley",
        LEAD_PARAGRAPH,
        "It is over.",
        BODY_PARAGRAPH,
    ]


@pytest.mark.parametrize("text", [LEAD_PARAGRAPH, BODY_PARAGRAPH, COMMENT])
def test_keeps_sections_and_headings_with_boilerplate_like_ids(tree, text):
    page = f"""{MENU}<article><h1>Aspirin</h1><p>{LEAD_PARAGRAPH}<section id="side-effects"><h2>Side effects</h2><p>{text}
        </section><div class="side-note">Buy now</div><h2 id="legal-history">Legal history</h2><p>{text}</article>"""
    main_blocks = [
        text for text, features in extract_text_blocks(page) if classify(tree, features)
    ]
    assert main_blocks == [
        "Aspirin",
        LEAD_PARAGRAPH,
        "Side effects",
        text,
        "Legal history",
        text,
    ]


@pytest.mark.parametrize("container", ["div", "article"])
@pytest.mark.parametrize(
    "phrase",
    ["河水上涨。", "かわのみず、", "น้ำท่วมหมู่บ้าน"],
    ids=["Han", "kana", "Thai"],
)
def test_keeps_paragraphs_with_links_in_scripts_without_spaces(tree, phrase, container):
    menu = f"<ul>{f'<li><a href=/>{phrase[:2]}</a>' * 4}</ul>"
    paragraph = f"<p>{phrase * 9}<a href=/>{phrase}</a>{phrase * 10}</p>"
    page = f"<div>{menu}</div><{container}><h1>{phrase * 2}</h1>{paragraph * 3}</{container}><div>{phrase}</div>"
    main_blocks = [
        (text, features.link_density)
        for text, features in extract_text_blocks(page)
        if classify(tree, features)
    ]
    assert main_blocks == [
        (phrase * 2, 0),
        *[(phrase * 20, pytest.approx(0.05, abs=0.03))] * 3,
    ]


def test_drops_form_heading_but_keeps_heading_with_boilerplate_like_id(tree):
    page = f"""{MENU}<article><h1>Aspirin</h1><p>{LEAD_PARAGRAPH}</p><form><h3>Write to us</h3><input></form><p>{BODY_PARAGRAPH}</p>
        <h2 id="discussion">Discussion</h2><p>{LEAD_PARAGRAPH}</p></article>"""
    main_blocks = [
        text for text, features in extract_text_blocks(page) if classify(tree, features)
    ]
    assert main_blocks == [
        "Aspirin",
        LEAD_PARAGRAPH,
        BODY_PARAGRAPH,
        "Discussion",
        LEAD_PARAGRAPH,
    ]


def test_ablating_count_features_increases_error_rate(spark, tree):
    def make_dataset(num_pages, seed):
        features, labels = zip(
            *collect_tuples(
                extract_labelled_blocks(generate_labelled_pages(spark, num_pages, seed))
            )
        )
        return np.array(features), np.array(labels)

    def error_rate(model, features):
        return np.mean(
            [
                classify(model, row) != is_main
                for row, is_main in zip(features, test_labels)
            ]
        )

    (train_features, train_labels), (test_features, test_labels) = make_dataset(
        600, 0
    ), make_dataset(200, 1)
    context_mask = np.arange(train_features.shape[1]) >= len(COUNT_FEATURES)
    baseline_error = error_rate(tree, test_features)
    masked_error = error_rate(tree, test_features * context_mask)
    retrained_error = error_rate(
        grow_tree(train_features * context_mask, train_labels, depth=14, leaf_cost=3),
        test_features,
    )
    assert min(masked_error, retrained_error) > max(0.1, 3 * baseline_error)


def test_classifier_is_accurate_on_sample_pages_without_structural_markup(
    tree, data_root
):
    is_correct = []
    for page in pq.read_table(data_root / "sf0.01/pages.parquet")["html"].to_pylist():
        num_before, num_article, num_after = (
            len(extract_text_blocks(part)) for part in re.split("</?article>", page)
        )
        flat_html = re.sub(
            r"<(/?)(?:div|footer|h1|li|p)\b[^>]*>",
            r"<\1p>",
            re.sub("</?(article|nav|ul)>", "", page),
        )
        labels = [False] * num_before + [True] * num_article + [False] * num_after
        is_correct += [
            classify(tree, features) == is_main
            for (_, features), is_main in zip(
                extract_text_blocks(flat_html), labels, strict=True
            )
        ]
    assert np.mean(is_correct) > 0.85


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist():
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        collect_tuples(page_main_text(spark, str(data_root / "sf0.01"))), expected
    )


def test_handles_null_empty_duplicate_and_long_pages(spark, tree):
    long_page = (4, f"<article>{f'<p>{BODY_PARAGRAPH}' * 3000}</article>")
    rows = [(None, None), (2, ""), (3, "<nav>menu</nav>"), long_page, long_page]
    pages_df = documents(spark, rows, "id bigint, html string")
    expected = [
        (None, ""),
        (2, ""),
        (3, ""),
        *[(4, "\n\n".join([BODY_PARAGRAPH] * 3000))] * 2,
    ]
    assert_same_rows(collect_tuples(pages_df.select("id", main_text(tree))), expected)


def test_extraction_and_training_handle_empty_input(spark, tree):
    empty_df = documents(spark, [], "html string, main_text string")
    assert collect_tuples(empty_df.select(main_text(tree))) == []
    assert train_block_classifier(empty_df) is False
