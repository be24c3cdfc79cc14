"""Tests for HTML block segmentation, the CRF and main text extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from ordersieve.llm.main_text.crf import SequenceBatch, LinearChainCrf
from ordersieve.llm.main_text.dom import Page
from ordersieve.llm.main_text.extractor import MainTextExtractor
from ordersieve.llm.main_text.features import (
    extract_block_features,
    get_transition_types,
)
from tests.llm.samples import generate_random_strings, generate_prose

LABELLED_SCHEMA = "html string, main_text string"


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n d<p>e&amp;f &lt;p&gt; &#x1F642;&nbsp;",
            ["a bc d", "e&f <p> 🙂"],
        ),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        (
            "<title>t</title><SCRIPT>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p title='a>b'>1 < 2<br>x<br> <br/>y", ["1 < 2 x", "y"]),
        ("<p>a<svg><title/><text>no</text></svg>b<span hidden>no</span>c", ["abc"]),
        (
            '<div style="display: none"><p>no</div><button>no</button><ul><li>a<li>b',
            ["a", "b"],
        ),
        ("</div></p>a</b><![if x]>b<p class='cut", ["ab"]),
        ("a<script>never closed", ["a"]),
    ],
)
def test_pages_are_segmented_into_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_feature_extraction_handles_arbitrary_markup_in_linear_time():
    parts = "<p> </p> <h1> </h1> <a href=x> </a> <nav> </nav> <svg> </svg> <li> <br> x . < > '"
    pathological = (
        "<div>x" * 20_000,
        "<a " * 50_000,
        "<b>" * 20_000 + "</i>" * 20_000,
        "&#" + "9" * 5000,
    )
    for source in (
        *generate_random_strings(parts.split(), 2000, 25),
        *pathological,
        "<script " * 50_000,
    ):
        page = Page(source)
        assert (
            len(extract_block_features(page))
            == len(get_transition_types(page))
            == len(page.blocks)
        )


def test_viterbi_and_gradients_match_brute_force_enumeration():
    rng = np.random.default_rng(3)
    crf = LinearChainCrf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3, 3)))
    batch = SequenceBatch(rng.integers(4, size=12), [2] * 6, [0, 1, 2, 0, 0, 1])
    paths = np.array(list(product(range(3), repeat=6)))

    def score_paths():
        prev_labels = np.where(batch.steps == 0, 0, np.roll(paths, 1, axis=1))
        return crf.scores(batch)[np.arange(6), prev_labels, paths].sum(1)

    def log_likelihood():
        return score_paths()[100] - np.logaddexp.reduce(score_paths())

    assert crf.decode(batch).tolist() == paths[score_paths().argmax()].tolist()
    gradients = list(crf.gradients(batch, paths[100]))
    for weights, gradient in zip((crf.emissions, crf.transitions), gradients):
        for index in np.ndindex(weights.shape):
            baseline = log_likelihood()
            weights[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def labelled_page(seed):
    rng = random.Random(seed)

    def make_line(max_words):
        return " ".join(
            generate_prose(rng.getrandbits(32), rng.randint(2, max_words)).split()
        )

    def wrap(name, inner_html):
        return rng.choice(
            [
                f"<{name}>{inner_html}</{name}>",
                f'<div class="{name}">{inner_html}</div>',
            ]
        )

    title, *lines = make_line(8), *(make_line(70) for _ in range(rng.randint(1, 6)))
    body = "".join(
        f"<p>{text}</p>" + rng.choice(["", "", wrap("ad", make_line(30))])
        for text in lines
    )
    comments = "".join(
        f"<div><p>{make_line(70)}</div>" for _ in range(rng.randint(0, 4))
    )
    menu = "".join(f"<li><a href=x>{make_line(2)}</a>" for _ in range(4))
    parts = [
        wrap("nav", menu),
        wrap("article", f"<h1>{title}</h1>{body}"),
        wrap("comments", comments),
    ]
    parts.insert(rng.choice([1, 3]), wrap("aside", f"<p>{make_line(60)}"))
    html = "".join(parts) + wrap("footer", make_line(20))
    return html, "\n".join([title, *lines])


@pytest.fixture(scope="module")
def extractor(spark, tmp_path_factory):
    rows = [*map(labelled_page, range(120)), (None, None), ("<nav>Home</nav>", None)]
    path = str(tmp_path_factory.mktemp("extractor") / "model.json")
    MainTextExtractor.train(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_pages=100
    ).save(spark, path)
    return MainTextExtractor.load(spark, path)


def test_held_out_pages_are_extracted_exactly(spark, extractor):
    pages = spark.createDataFrame(
        map(labelled_page, range(1000, 1200)), LABELLED_SCHEMA
    )
    assert extractor.extract(pages).filter("text = main_text").count() >= 196


def test_extract_handles_null_duplicate_and_very_long_pages(spark, extractor):
    lines = [f"Sentence number {n} of a very long article." for n in range(20_000)]
    long_page = "<article><p>" + "<p>".join(lines), "\n".join(lines)
    rows = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        labelled_page(5),
        labelled_page(5),
        long_page,
    ]
    pages = spark.createDataFrame(rows, LABELLED_SCHEMA).selectExpr("*", "1 AS text")
    assert [row.text for row in extractor.extract(pages).collect()] == [
        text for _, text in rows
    ]
    assert extractor.extract(pages.filter("false")).isEmpty()


def test_model_trained_on_empty_input_extracts_empty_text(spark):
    pages = spark.createDataFrame([labelled_page(1)], LABELLED_SCHEMA)
    assert (
        MainTextExtractor.train(pages.filter("false")).extract(pages).first().text == ""
    )
