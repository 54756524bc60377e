import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.crf import LinearChainCrf, compute_marginals
from lapsewatch.llm.html_blocks import extract_leaf_blocks
from lapsewatch.llm.html_extraction import (
    MainTextExtractor,
    fit_main_text_extractor,
    label_by_markup,
)
from tests.llm import corpora

PAGES_SCHEMA = "page_id bigint, html string, main_text string"


def generate_page(rng):
    """Return an HTML page without semantic markup and its expected main text."""
    paragraphs = [
        corpora.prose(rng, rng.choice([2, 30, 60])) + "."
        for _ in range(rng.randint(2, 6))
    ]
    menu = "".join(f'<li><a href="/">{corpora.prose(rng, 1)}</a>' for _ in range(4))
    comments = "".join(
        f"<div><p>{corpora.prose(rng, 30)}.</p></div>" for _ in range(rng.randint(0, 3))
    )
    article = "".join(f"<p>{text}</p>" for text in paragraphs)
    html = f'<ul>{menu}</ul><div>{article}</div><div id="userComments">{comments}</div><div>&copy; site</div>'
    return html, "\n".join(paragraphs)


def wrap_in_nested_elements(html):
    """Wrap the HTML in 64 nested divs, each with a distinct class name."""
    return (
        "".join(f'<div class="x{a}{b}">' for a, b in product("abcdefgh", repeat=2))
        + html
        + "</div>" * 64
    )


DEEPLY_NESTED_PAGE = f"""<article class="outermost"><p>The longest paragraph.</p>{wrap_in_nested_elements("<p>Deep text.</p>")}
    <div class="comments">{wrap_in_nested_elements("<p>A reply.</p>")}</div></article><p>Outside."""


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(0)
    rows = [(page_id, *generate_page(rng)) for page_id in range(60)]
    return corpora.frame(
        spark,
        [*rows, rows[0], (-1, None, ""), (-2, "<p>x", None), (None, "<p>x", "x")],
        PAGES_SCHEMA,
    )


@pytest.fixture(scope="module")
def extractor(pages):
    return fit_main_text_extractor(pages.filter("NOT coalesce(page_id >= 40, false)"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n <b>b</b>c&amp;&#x44;&nbsp;&eacute; <p>next", ["a bc&D é", "next"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a<script></script>b',
            ["ab"],
        ),
        ("<div>a<br>b<br> <br>c<hr>d<p>e</p>f</div></div></p>", ["a b", *"cdef"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            '<p hidden>a</p><div style="display: none"><p>b</p></div><select><option>c</select>d',
            ["d"],
        ),
        (
            '<p>a<span style="DISPLAY:NONE">x<span>y</span><br><br>z</span>b <img hidden>c',
            ["ab c"],
        ),
        ("<p hidden>x<p>a<b hidden>y</p>b<ul><li hidden>z<li>c</ul>", list("abc")),
        ("<div>a<svg><path></div><div>b</div>", list("ab")),
        ("1 < 2 &amp;lt; 3", ["1 < 2 &lt; 3"]),
    ],
)
def test_extracts_leaf_blocks(html, blocks):
    assert extract_leaf_blocks(html)[0] == blocks


def test_unclosed_named_anchor_is_not_counted_as_link():
    _, features = extract_leaf_blocks(
        '<a name="top"><p>Prose.</p><p><a href="/">Home</a></p>'
    )
    assert "links=0" in features[0] and "links=4" in features[1]


def test_deeply_nested_blocks_inherit_exactly_their_ancestors_features():
    _, (_, deep, reply, outside) = extract_leaf_blocks(DEEPLY_NESTED_PAGE)
    article_features = {
        "in=article",
        "holds=prose",
        "name=outermost",
        "name=xaa",
        "name=xhh",
    }
    comment_features = {"kind=comment", "furniture=True"}
    assert article_features <= set(deep) and comment_features.isdisjoint(deep)
    assert article_features | comment_features <= set(reply) and (
        article_features | comment_features
    ).isdisjoint(outside)


def test_ancestor_markup_determines_labels_of_deeply_nested_blocks(spark):
    model = LinearChainCrf(
        {"any": -1.0, "name=outermost": 2.0, "kind=comment": -2.0},
        [[0.0, 0.0], [0.0, 0.0]],
    )
    labelled_row = label_by_markup(
        corpora.frame(spark, [(DEEPLY_NESTED_PAGE,)], "html string")
    ).first()
    assert (
        MainTextExtractor(model).main_text(DEEPLY_NESTED_PAGE)
        == labelled_row.main_text
        == "The longest paragraph.\nDeep text."
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </div> <div> <br> <a> <svg> </body> <![x <!-- & < x".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(parts):
    texts, features = extract_leaf_blocks("".join(parts))
    assert len(texts) == len(features) and all(texts)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 6] * 10:
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        labellings = np.array(list(product((0, 1), repeat=length)))
        potentials = np.exp(
            [
                scores @ labels + sum(transitions[pair] for pair in pairwise(labels))
                for labels in labellings
            ]
        )
        model = LinearChainCrf(
            {str(index): score for index, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            model.decode([[name, "unknown"] for name in model.weights])
            == labellings[potentials.argmax()].tolist()
        )
        marginals, transition_counts = compute_marginals(
            np.tile(scores, 2), np.tile(np.arange(length), 2), transitions
        )
        assert marginals == pytest.approx(
            np.tile(potentials @ labellings / potentials.sum(), 2)
        )
        assert transition_counts[1, 1] == pytest.approx(
            2
            * potentials
            @ (labellings[:, 1:] * labellings[:, :-1]).sum(1)
            / potentials.sum()
        )


def test_extracts_main_text_from_held_out_pages(extractor, pages):
    rows = extractor.extract(pages.filter("page_id >= 40")).collect()
    assert len(rows) == 20 and all(
        (row.text, row.n_chars) == (row.main_text, len(row.main_text)) for row in rows
    )


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [
        "A sentence that is long enough to be a paragraph of an article, as this one is meant to be."
    ] * 15_000
    htmls = [
        None,
        "",
        "<script>only()</script>",
        "<div>" * 5_000,
        "<div><p>" + "<p>".join(paragraphs),
        None,
    ]
    pages = corpora.frame(
        spark,
        zip([0, 1, 2, 3, 4, None], htmls, "abcdef"),
        "page_id long, html string, text string",
    )
    extracted_df = extractor.extract(corpora.with_conflicting_columns(pages))
    corpora.assert_input_preserved(
        extracted_df, corpora.with_conflicting_columns(pages), ["text", "n_chars"]
    )
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        "",
        "\n".join(paragraphs),
        "",
    ]


def test_empty_training_set_keeps_all_blocks(spark):
    empty_df = corpora.frame(spark, [], PAGES_SCHEMA)
    extractor = fit_main_text_extractor(empty_df)
    assert (
        extractor.extract(empty_df).collect() == []
        and extractor.main_text("<nav>a</nav><p>b") == "a\nb"
    )


def test_labels_only_pages_with_article_markup(spark):
    htmls = [
        '<nav>menu</nav><article><h1>Title</h1><p>Text<div class="ad-box">buy</div></article>',
        "<p>bare",
        None,
    ]
    labelled_df = label_by_markup(corpora.frame(spark, zip(htmls), "html string"))
    assert [row.main_text for row in labelled_df.collect()] == [
        "Title\nText",
        None,
        None,
    ]
