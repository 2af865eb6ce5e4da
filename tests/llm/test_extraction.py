import re
from html import unescape
from itertools import compress, product
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.llm import extraction, queries
from footfall.llm.crf import ChainCrf, SequenceItem
from footfall.llm.html_blocks import extract_leaf_blocks
from footfall.llm.page_layouts import generate_synthetic_pages
from tests.llm import corpora

# All pages and reader comments in this file are synthetic test data.
ONE, TWO, OTHER = (corpora.generate_text(seed, 45) + "." for seed in range(3))
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/x>About us</a><li><a href=/y>Shop</a></ul>"
)
ARTICLE_HTML = f"<h1>A title</h1><p>{ONE}<h2>Part two</h2><p>{TWO}</p><p>Yes.</p>"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<aside>{OTHER}</aside></article>"
    f"<section id=comments><h3>Replies</h3><article><p>{OTHER}</p></article></section></main>",
    f"<div class='cookie-bar'><p>{OTHER}</p></div><div id=mainContent>{ARTICLE_HTML}"
    f"<div class='ad slot'>{OTHER}</div><form><label>Mail</label><button>Go</button></form></div>"
    f"<div class=comment><div class=content><p>{OTHER}</p></div></div><footer>{OTHER}",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div><div>&copy; 2024 Site</div>",
    f"<nav>{MENU_HTML}</nav><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div class=footer>{OTHER}</div>",
    f"<form id=page><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer></form>",
    f"<div class='page has-sidebar'><article>{ARTICLE_HTML}</article><div id=sidebar>{OTHER}</div></div>",
    f"<nav>{MENU_HTML}</nav><div class=with-sidebar><article class='has-comments'>{ARTICLE_HTML}</article>",
]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return extraction.fit_extractor(queries.read_corpus(spark, corpus_dir, "pages"))


def test_report_extracts_all_articles_including_unseen_pages(spark, samples):
    pages = queries.read_corpus(spark, f"{samples}/sf0.1", "pages").collect()
    expected = {}
    for page_id, url, html in pages:
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = (url, text, len(text))
    rows = queries.extract_articles(spark, f"{samples}/sf0.1").collect()
    assert {row.page_id: row[1:] for row in rows} == expected


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_handwritten_layouts(model, html):
    assert (
        extraction.extract_page_text(html, model)
        == f"A title {ONE} Part two {TWO} Yes."
    )


def test_model_trained_on_explicit_labels_is_accurate_on_held_out_pages(spark):
    schema = "html string, main_blocks array<string>"
    train_df = spark.createDataFrame(generate_synthetic_pages(200, seed=1), schema)
    model = extraction.fit_extractor(train_df, starters=0)
    held_out = generate_synthetic_pages(200, seed=2)
    matches = [
        extraction.extract_page_text(html, model) == " ".join(blocks)
        for html, blocks in held_out
    ]
    assert sum(matches) >= 0.9 * len(matches)


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a<b>b</b>\n c<br>d<P>e &amp;lt; &#x1F600; &eacute",
            ["ab c d", "e &lt; \U0001f600 é"],
        ),
        ('x<script>a="</p><p>"</script>y<!-- <p>z --><style>p{}</STYLE >', ["xy"]),
        (
            '<div title="a>b">1 < 2 <3</div></span></p>tail<a href="',
            ["1 < 2 <3", "tail"],
        ),
        ("<p>a<span hidden>b</span>c<svg><text>d</text></svg>e<svg/>f", ["acef"]),
        (
            "<div style='display: none'><p>a</div><ul><li>b<li>c</ul><!-- open",
            ["b", "c"],
        ),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["� A"]),
        ("<div><b>" * 30_000 + "deep" + "</i>" * 30_000, ["deep"]),
    ],
    ids=range(7),
)
def test_extracts_blocks_from_malformed_html(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_viterbi_matches_exhaustive_search():
    rng = Random(0)
    for _ in range(50):
        transitions = [[[rng.gauss() for _ in "ft"] for _ in "ft"] for _ in "ft"]
        crf = ChainCrf({name: rng.gauss() for name in "abcde"}, transitions)
        sequence = [
            SequenceItem(rng.sample("abcde", 2), rng.random() < 0.5) for _ in range(6)
        ]

        def score(labels):
            emission = sum(
                crf.weights[f]
                for item in compress(sequence, labels)
                for f in item.features
            )
            return emission + sum(
                transitions[s.tied][a][b]
                for s, a, b in zip(sequence[1:], labels, labels[1:])
            )

        best_score = max(map(score, product([False, True], repeat=6)))
        assert score(crf.decode(sequence)) == pytest.approx(best_score)


def test_model_fitted_on_empty_table_handles_edge_case_rows(spark):
    long_page = f"<nav>{MENU_HTML}</nav><article>{f'<p>{ONE}' * 8000}</article>"
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        long_page: " ".join([ONE] * 8000),
    }
    pages_df = spark.createDataFrame(
        [(html,) for html in [*expected, None]], "html string"
    )
    pages_df = corpora.with_conflicting_columns(pages_df).withColumn("text", F.lit(0))
    model = extraction.fit_extractor(pages_df.limit(0))
    rows = extraction.extract_main_text(pages_df, model).collect()
    assert len(rows) == 5
    assert all(row.text == expected[row.html] and row.key == "key" for row in rows)
    assert extraction.extract_main_text(pages_df.limit(0), model).collect() == []
