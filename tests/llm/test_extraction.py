import html
import re
from random import Random

import numpy as np
import pytest

from fleetlake.llm import jobs
from fleetlake.llm.extraction import extract_main_text, fit_labeller
from fleetlake.llm.html_blocks import TRAIT_BITS, parse_leaf_blocks
from fleetlake.llm.layouts import SyntheticPage
from fleetlake.llm.recurrent import BiLstm
from fleetlake.session import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import generate_text, with_colliding_columns

# Handwritten page templates. {a} to {c} are the article content, and {x} is boilerplate prose.
PAGES = [
    "<header><h1>Site</h1><nav><a>Home</a> <a>News</a></nav></header><div id=cookieBanner><p>{x}</div><main><article>"
    "<header><h1>{a}</h1></header><p>{b}<div class='ad-slot'>{x}</div><p>{c}<footer>{x}</footer></article>"
    "<section id=comments><h2>Comments</h2><article class=comment><p>{x}</article></section></main><footer>{x}",
    "<body class=has-sidebar><form><div class=top-menu><a>One</a></div><div class=post-body><h1>{a}</h1><p>{b}</p>"
    "<p>{c}</p></div><div class=sidebar><h3>More</h3><p>{x}</p></div></form>",
    "<div><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul></div><div><h1>{a}</h1><p>{b}</p><p>{c}</p></div>"
    "<div><h3>More</h3><ul><li><a>Another story</a><li><a>And one more</a></ul></div><div>© 2020 Example</div>",
    "<table><tr><td><a>Home</a> | <a>News</a> | <a>Shop</a><tr><td><a>One</a><br><a>Two</a><td><h1>{a}</h1><p>{b}"
    "<p>{c}<tr><td>© 2020 Example</table>",
    "<div class=c1><a>One</a> <a>Two</a></div><div class=c2><h1>{a}</h1><div>{b}</div><div>{c}</div></div>"
    "<div class=c3><h3>Comments</h3><div><b>Anna</b><p>{x}</p></div></div><div class=c4>© Example</div>",
    "<nav><a>One</a></nav><article><h1><a>{a}</a></h1><div><p>{b}</p></div><div><div><p>{c}</p></div></div></article>"
    "<div class=c5><p>{x}</p></div>",
    "<h1>{a}</h1><p>{b}</p><script>var p = '<p>{x}</p>';</script><p>{c}</p>",
]


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_labeller(jobs.read_table(spark, small_dir, "pages"))


def extract_texts(spark, labeller, pages):
    df = create_small_df(
        spark,
        [(i, page, 0) for i, page in enumerate(pages)],
        "page_id long, html string, text int",
    )
    rows = sorted(
        collect_rows(
            extract_main_text(with_colliding_columns(df), labeller).select(
                "page_id", "text", "n_chars"
            )
        )
    )
    assert all(len(text) == length for _, text, length in rows)
    return [text for _, text, _ in rows]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d <p><i>e<br>f</p>g", ["a bc d", "e", "f", "g"]),
        (
            "<P title='a>b'>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy</P>",
            ["<p> &amp; é😀 ©"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script ><!-- <p>x -->a < b <3",
            ["a < b <3"],
        ),
        (
            "a<span hidden>x<br>y</span>b<svg/><svg><text>x</text></svg>c<p style='display: none'>x<p>d",
            ["abc", "d"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></body>d<!-- never closed <p>x",
            ["a", "b", "c", "d"],
        ),
        ("<![odd]><?xml?>a&#" + "9" * 5000 + ";b<a href='", ["a�b"]),
        ("<div>" * 50_000 + "a" + "</b>" * 50_000 + "<a " * 50_000, ["a"]),
    ],
    ids=["inline", "references", "raw", "unseen", "unclosed", "broken", "deep"],
)
def test_parse_leaf_blocks(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


def test_block_has_only_traits_shared_by_all_its_text():
    blocks = parse_leaf_blocks(
        "<ul><li class=adSlot>a<li class=shadow>b <span class=ad>c</span></ul>"
    )
    assert [block.traits for block in blocks] == [
        TRAIT_BITS["item"] | TRAIT_BITS["advert"],
        TRAIT_BITS["item"],
    ]


def test_bilstm_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    network = BiLstm(4, 3, 2, rng, np.float64)
    inputs = rng.standard_normal((9, 4))
    targets = rng.integers(2, size=9)

    def compute_loss():
        logits = network.logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(inputs, lengths, targets).items():
        baseline = compute_loss()
        perturbation = 1e-7 * rng.standard_normal(gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - baseline == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
    baseline = network.logits(inputs, lengths)
    inputs[5] += 1
    assert np.flatnonzero(network.logits(inputs, lengths) != baseline).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_extracts_articles_from_handwritten_layouts(spark, labeller):
    rng = Random(3)
    word_counts = {"a": 6, "b": 70, "c": 40, "x": 50}
    contents = [
        {name: generate_text(rng, count) + "." for name, count in word_counts.items()}
        for _ in range(10)
    ]
    pages = [template.format(**content) for template in PAGES for content in contents]
    assert extract_texts(spark, labeller, pages) == [
        "{a}\n{b}\n{c}".format(**content) for _ in PAGES for content in contents
    ]


def test_generalizes_to_held_out_layouts_with_and_without_semantic_markup(
    spark, labeller
):
    rng = Random(4)
    texts = [generate_text(rng, rng.randint(5, 90)) + "." for _ in range(500)]
    layouts = [SyntheticPage(texts, rng) for _ in range(400)]
    extracted = extract_texts(spark, labeller, [layout.page() for layout in layouts])
    for semantic_rate, min_jaccard in ((1.0, 0.99), (0.0, 0.93)):
        pairs = [
            (layout.main, set(text.splitlines()))
            for layout, text in zip(layouts, extracted)
            if layout.telling == semantic_rate
        ]
        assert sum(
            len(expected & actual) for expected, actual in pairs
        ) > min_jaccard * sum(len(expected | actual) for expected, actual in pairs)


def test_handles_null_empty_duplicate_and_very_long_pages(spark, labeller):
    lines = [generate_text(Random(i), 1 + i % 30) for i in range(5000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    pages = [
        None,
        "",
        "<html><head></head></html>",
        "<nav><a>Home</a></nav>",
        long_page,
        long_page,
    ]
    assert extract_texts(spark, labeller, pages) == [
        "",
        "",
        "",
        "",
        *["\n".join(lines)] * 2,
    ]
    assert extract_texts(spark, labeller, []) == []


def test_labeller_prefers_ground_truth_over_markup_and_fits_on_empty_input(spark):
    rng = Random(5)
    schema = "page_id long, html string, main string"
    texts = [(generate_text(rng, 20), generate_text(rng, 20)) for _ in range(100)]
    rows = [
        (None, f"<aside>{main}</aside><article>{boilerplate}</article>", main)
        for main, boilerplate in texts
    ]
    supervised_labeller = fit_labeller(
        create_small_df(spark, rows[1:], schema), truth="main", layouts=1, steps=30
    )
    assert extract_texts(spark, supervised_labeller, [rows[0][1]]) == [rows[0][2]]
    synthetic_only_labeller = fit_labeller(
        create_small_df(spark, [], schema), layouts=200, steps=60
    )
    assert extract_texts(spark, synthetic_only_labeller, [rows[0][1]]) == [texts[0][1]]


def test_job_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    extracted = {
        row.page_id: row.text for row in jobs.extract_pages(spark, medium_dir).collect()
    }
    for page in jobs.read_table(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert extracted[page.page_id] == "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
