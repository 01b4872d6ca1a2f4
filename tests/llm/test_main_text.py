"""Tests for main-text extraction on synthetic pages."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from crawlframe.llm import main_text as extraction
from crawlframe.llm.main_text import (
    Scorer,
    TokenWeights,
    best_stretch,
    extract_main_text,
    train_weights,
)
from crawlframe.llm.page_cues import PageOutline
from crawlframe.llm.page_layouts import generate_synthetic_page
from crawlframe.llm.page_tokens import Page
from crawlframe.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, make_df
from tests.llm.brute_force import generate_text

MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 25)

PAGES = {
    None: "",
    "": "",
    "<nav>only a menu</nav><script>var unclosed = '<p>": "",
    "bare  text, 1 < 2": "bare text, 1 < 2",
    f"<article><h1>A &amp; B&#33;</h1><p>In<b>line</b>\n\t&lt;p&gt;<br>Next<p>&#{'9' * 5000};</article>tail": (
        "A & B!\nInline <p>\nNext\n�"
    ),
    f"""<body class="has-sidebar"><header>Site name</header><div class="cookie-notice"><p>{generate_text(3, 60)}</div>
        <main><article><header><h1>Headline</h1></header><p title="a > b">{FIRST}<!-- <p>no</p> -->
        <div class="inlineAd"><p>Buy this</p></div><style>p {{}}</style><p hidden>secret<p>{SECOND}</p>
        <form><label>Your address</label></form><section id="comments"><article><p>{generate_text(4, 200)}</article></section>
        </article><p>Read next</main><aside><p>{generate_text(5, 90)}</aside><footer>Imprint""": f"Headline\n{FIRST}\n{SECOND}",
    f"""<div><div>Log in</div>{MENU}</div><div><h1>Headline</h1><p>{FIRST}</p><p>{SECOND} <a href=x>more</a></p></div>
        <div>{MENU}<div>All rights reserved</div></div>""": f"Headline\n{FIRST}\n{SECOND} more",
    "<form>Search<main><article class='post comments-open'>Story</article><article class=comment>Nice": "Story",
    f"""<form>Search</form><form id=page><nav>{MENU}</nav><div><h1>Headline</h1><p>{FIRST}</p></div>
        <div class=sidebar><p>{SECOND}</div><footer>Imprint</footer></form>""": f"Headline\n{FIRST}",
    f"""<header><h1>Site name</h1></header><div class="content-sidebar-wrap"><article><h1>Headline</h1><p>{FIRST}
        </article><div class=sidebar><p>{generate_text(5, 90)}</div></div>""": f"Headline\n{FIRST}",
    f"<div><h1>Headline</h1><p>{SECOND}</div><div class=sidebar><h1>About</h1>{generate_text(5, 90)}": f"Headline\n{SECOND}",
    f"<div class=cookie-notice><h1>Your privacy</h1><p>{FIRST}</div>": "",
    f'<div class="site header-fixed"><article><h1>Headline</h1><p>{FIRST}</p></article></div>': f"Headline\n{FIRST}",
    f'<div class="page nav-closed"><nav>{MENU}</nav><article><p>{FIRST}<p>{SECOND}</article>': f"{FIRST}\n{SECOND}",
    f"<main><p>{generate_text(6, 120)}</p></main><article>Read more</article>": generate_text(
        6, 120
    ),
    f"<article><a>Other story</a></article><main><h1>Headline</h1><p>{FIRST}</p></main>": f"Headline\n{FIRST}",
    f"""<article><h1>Headline</h1><p>{FIRST}<section id="related-work"><h2>Related work</h2><p>{SECOND}</section>
        <h2 id="social-history">Social history</h2><pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>
        </article>""": f"Headline\n{FIRST}\nRelated work\n{SECOND}\nSocial history\nx = 1 # one",
    f'<article><h1>Headline</h1><p>{FIRST}</p><div class="replies"><p>{generate_text(7, 150)}</div>': f"Headline\n{FIRST}",
    f'<div><h1>Headline</h1><p>{FIRST}</div><div class="replies"><p>{generate_text(7, 90)}<p>{SECOND}': f"Headline\n{FIRST}",
    f'<article><h1>Headline</h1><p>{FIRST}</article><div class="leserbriefe"><p>{generate_text(8, 60)}': f"Headline\n{FIRST}",
    "<article>" + "<div><p>deep" * 20_000: "\n".join(["deep"] * 20_000),
}


def main_text(weights: TokenWeights, html: str | None) -> str:
    return weights.main_texts(pa.array([html], pa.string()))[0]["text"].as_py()


def test_best_stretch_finds_maximum_subarray():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(15))]
        max_sum = max(
            [
                0,
                *(
                    sum(scores[start:stop])
                    for start, stop in combinations(range(len(scores) + 1), 2)
                ),
            ]
        )
        assert sum(scores[position] for position in best_stretch(scores)) == max_sum
    assert best_stretch([2, -9, 2]) == range(1)


@pytest.fixture(scope="module")
def learned(spark, sample_dir) -> TokenWeights:
    """Train weights on the sample pages, which share a single layout that differs from those tested here."""
    return extraction.train_on_landmarks(read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("html", PAGES, ids=map(str, range(len(PAGES))))
def test_learned_weights_generalize_to_unseen_layouts(learned, html):
    assert main_text(learned, html) == PAGES[html]


def test_preserves_duplicate_pages_and_scores_only_tags_negative(spark, learned):
    pages_df = make_df(spark, "html string", zip([*PAGES, *PAGES]))
    assert_same_rows(extract_main_text(pages_df, learned), [*PAGES.items()] * 2)
    for page in (Page.parse(html[:5000]) for html in PAGES if html):
        scorer, outline = Scorer(learned), PageOutline(page)
        assert all(
            (scorer.score(token, outline) < 0) == bool(token.tag)
            for token in page.tokens
        )


def test_held_out_accuracy_requires_weights_and_maximum_subarray(learned, monkeypatch):
    def compute_accuracy(weights: TokenWeights) -> float:
        return sum(main_text(weights, html) == text for html, text in pages) / len(
            pages
        )

    pages = [
        generate_synthetic_page(
            [generate_text((seed, line), 5 + 9 * line) for line in range(6)], seed
        )
        for seed in range(300)
    ]
    assert compute_accuracy(learned) > 0.8 and compute_accuracy(TokenWeights()) < 0.3
    monkeypatch.setattr(
        extraction, "best_stretch", lambda scores: range(len(list(scores)))
    )
    assert compute_accuracy(learned) < 0.4


def test_trains_weights_on_pages_without_landmarks(spark):
    html = f"<nav>{MENU}</nav><div><h1>Headline</h1><p>{FIRST}</p></div><div class=footer>{SECOND}</div>"
    weights = extraction.train_on_landmarks(
        make_df(spark, "html string", [(html,)]), n_layouts=1000
    )
    assert main_text(weights, html) == f"Headline\n{FIRST}"


def test_supervised_training_learns_layout_without_known_cues(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        content = generate_text(seed, 20)
        boilerplate = generate_text(-seed, 120)
        return (
            f"{MENU}<div class=story><p>{content}</p></div><div class=chatter><p>{boilerplate}</p></div>",
            content,
        )

    weights = train_weights(
        make_df(
            spark,
            "html string, main_text string",
            [*map(make_labeled_page, range(1, 40)), ("<p>x", None)],
        )
    )
    html, expected = make_labeled_page(99)
    assert main_text(weights, html) == expected != main_text(TokenWeights(), html)
