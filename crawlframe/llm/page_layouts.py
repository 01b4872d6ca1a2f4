"""Synthetic labelled pages for data augmentation, generated by embedding a known article in random boilerplate.

Pages with article landmarks tend to come from a few templates, so a model trained only on them would overfit to the
landmark. In these layouts the landmark is missing or misleading as often as on the web, and boilerplate keywords also
appear on wrappers around the article and in its section anchors.
"""

import random
from html import escape
from itertools import count

# Common class, id and role keywords, grouped by page component.
_MENU_NAMES = "banner breadcrumb breadcrumbs header masthead menu nav navbar navigation toolbar topbar".split()
_NOTICE_NAMES = "alert consent cookie cookies gdpr modal notice overlay popup".split()
_PROMO_NAMES = """ad ads advert adverts advertisement advertising newsletter promo recommended related share sharing signup
    social sponsor sponsored subscribe""".split()
_SIDEBAR_NAMES = "complementary popular rail sidebar trending widget".split()
_COMMENT_SECTION_NAMES = (
    "comment comments discussion feedback replies reply responses thread".split()
)
_COMMENT_ITEM_NAMES = "comment reply response".split()
_FOOTER_NAMES = "colophon contentinfo copyright footer legal pager pagination".split()
_NEUTRAL_NAMES = "area block body box container content entry inner item main page post row site story text wrap".split()
_STATE_NAMES = "active closed fixed has left no open right with".split()
_BOILERPLATE_NAMES = [
    *_MENU_NAMES,
    *_NOTICE_NAMES,
    *_PROMO_NAMES,
    *_SIDEBAR_NAMES,
    *_COMMENT_SECTION_NAMES,
    *_FOOTER_NAMES,
]


def generate_synthetic_page(lines: list[str], seed: int) -> tuple[str, str]:
    """Generate a random page around a contiguous excerpt of an article and return `(html, main_text)`."""
    rng = random.Random(seed)
    start = rng.choice([0, rng.randrange(len(lines))])
    excerpt = lines[start : start + rng.choice([1, 2, 3, 6, 12])]
    if rng.random() < 0.2:
        excerpt = [" ".join(line.split()[: rng.randint(1, 6)]) for line in excerpt]
    return _LayoutGenerator(rng).page(excerpt)


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._rng = rng
        self._pick = rng.choice
        self._numbers = count()

    def page(self, lines: list[str]) -> tuple[str, str]:
        headline = [self._words(1, 10)] if self._by_chance(0.75) else []
        article, boilerplate_rate = self._story(headline, lines), self._pick(
            [0, 0.2, 0.5, 0.8]
        )
        if self._by_chance(0.05):
            article, headline, lines, boilerplate_rate = "", [], [], 0.2

        def sample_boilerplate(*builders) -> str:
            return "".join(
                build() for build in builders if self._by_chance(boilerplate_rate)
            )

        main_column = (
            sample_boilerplate(self._inset)
            + article
            + sample_boilerplate(self._inset, self._comments, self._teaser)
        )
        main_column = (
            f"<main>{main_column}</main>"
            if self._by_chance(0.3) and "<main" not in article
            else self._frame(main_column)
        )
        # If the article has a landmark, adjacent prose is boilerplate even without an identifying class or id.
        has_landmark = (
            "<main" in main_column or article.startswith("<article") and bool(headline)
        )
        columns = [
            main_column,
            sample_boilerplate(
                self._sidebar, self._teaser, *[self._nameless] * has_landmark
            ),
        ]
        content = self._frame("".join(self._rng.sample(columns, 2)))
        html = self._frame(
            sample_boilerplate(self._notice, self._masthead, self._menu)
            + content
            + sample_boilerplate(self._menu, self._footer)
        )
        return html, "\n".join([*headline, *lines])

    def _story(self, headline: list[str], lines: list[str]) -> str:
        header = "".join(
            self._pick(["<h1>{}</h1>"] * 3 + ["<header><h1>{}</h1></header>"]).format(
                title
            )
            for title in headline
        )
        has_inline_boilerplate = self._by_chance(0.5)
        blocks = []
        for line in lines:
            blocks += [self._inset()] * (
                has_inline_boilerplate and bool(header or blocks)
            ) + [self._paragraph(escape(line))]
        body = (
            self._element("div", _NEUTRAL_NAMES, "".join(blocks))
            if self._by_chance(0.3)
            else "".join(blocks)
        )
        body += "".join(
            build() for build in (self._inset, self._comments) if self._by_chance(0.2)
        )
        tag = self._pick(
            ["article", "article", "article", "main", "div", "div", "section", ""]
        )
        keywords = (
            _NEUTRAL_NAMES * 4 + _BOILERPLATE_NAMES
            if tag == "article"
            else _NEUTRAL_NAMES
        )
        return (
            self._element(tag, keywords, header + body, bare=0.5)
            if tag
            else header + body
        )

    def _paragraph(self, text: str) -> str:
        anchor, (first_word, _, rest) = (
            f"{self._pick(_BOILERPLATE_NAMES)}-{self._pick(_NEUTRAL_NAMES)}",
            text.partition(" "),
        )
        variants = [
            *(
                f"<h2 id={anchor}>{text}</h2>",
                f"<h3>{text}</h3>",
                f"<section id={anchor}><p>{text}</p></section>",
            ),
            *(
                f"<ul><li>{text}</li></ul>",
                f"<ol><li>{text}</ol>",
                f"<table><tr><td>{text}</td></tr></table>",
            ),
            *(
                f"<blockquote><p>{text}</p></blockquote>",
                f"<pre><code><span>{text}</span></code></pre>",
            ),
            *(
                f"<figure><img><figcaption>{text}</figcaption></figure>",
                f"<div>{text}</div>",
                f"{text}<br>",
            ),
            *(
                f"<p><{tag}>{first_word}</{tag}> {rest}</p>"
                for tag in ("a", self._pick(["b", "em", "i", "strong"]))
            ),
        ]
        return self._pick(variants) if self._by_chance(0.5) else f"<p>{text}</p>"

    def _frame(self, content: str) -> str:
        if (
            not content
            or self._by_chance(0.5)
            or not any(marker in content for marker in ("<article", "<main", "><h1"))
        ):
            return content
        return self._element(
            self._pick(["div"] * 5 + ["form"]),
            _NEUTRAL_NAMES + _MENU_NAMES + _SIDEBAR_NAMES + _FOOTER_NAMES,
            content,
        )

    def _masthead(self) -> str:
        title = self._pick(["<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>", "{}"]).format(
            self._words(1, 8)
        )
        return self._furniture(
            "header", _MENU_NAMES, title + self._links() * self._by_chance(0.5)
        )

    def _menu(self) -> str:
        nav = self._furniture(
            "nav", _MENU_NAMES, self._pick([self._links(), self._words(1, 6)])
        )
        return self._pick([self._links(), nav])

    def _notice(self) -> str:
        return self._furniture(
            "dialog",
            _NOTICE_NAMES,
            self._prose() + f"<button>{self._words(1, 2)}</button>",
        )

    def _inset(self) -> str:
        if self._by_chance(0.15):
            return f"<form><label>{self._words(1, 12)}</label><input><button>{self._words(1, 2)}</button></form>"
        content = self._pick(
            [self._links(), self._words(1, 25), f"<p>{self._words(1, 40)}</p>"]
        )
        return self._furniture(
            self._pick(["aside", "aside", "nav", "button"]),
            _PROMO_NAMES * 2 + _NOTICE_NAMES,
            content,
        )

    def _sidebar(self) -> str:
        return self._furniture(
            "aside", _SIDEBAR_NAMES, self._pick([self._links(), self._prose()])
        )

    def _nameless(self) -> str:
        return self._element("div", _NEUTRAL_NAMES, self._prose(), bare=0.7)

    def _teaser(self) -> str:
        templates = [
            "<article>{}</article>",
            "<article><p>{}</p></article>",
            "<article><h2><a>{}</a></h2></article>",
        ]
        return self._pick(
            [*templates, "<div>{}</div>", "<p><a>{}</a></p>", "<p>{}</p>"]
        ).format(self._words(1, 5))

    def _comments(self) -> str:
        tag = self._pick(["article", "div", "div", "li"])
        has_wrapper = self._by_chance(0.8)
        texts = (
            self._prose().replace("h1>", "h4>") for _ in range(self._rng.randint(1, 3))
        )
        posts = "".join(
            self._element(tag, _COMMENT_ITEM_NAMES, text, bare=0.6 * has_wrapper)
            for text in texts
        )
        comment_section = self._element(
            self._pick(["div", "section"]),
            _COMMENT_SECTION_NAMES,
            self._pick([posts, posts, self._prose()]),
        )
        return comment_section if has_wrapper else posts

    def _footer(self) -> str:
        return self._furniture(
            "footer",
            _FOOTER_NAMES,
            self._pick([self._words(1, 20), self._prose(), self._links()]),
        )

    def _furniture(self, tag: str, keywords: list[str], content: str) -> str:
        """Wrap boilerplate in either its semantic tag or a `<div>` with an identifying class or id."""
        if self._by_chance(0.3):
            return self._element(tag, _NEUTRAL_NAMES + keywords, content, bare=0.7)
        return self._element("div", keywords, content)

    def _element(
        self, tag: str, keywords: list[str], content: str, bare: float = 0
    ) -> str:
        parts = self._rng.sample(
            [self._pick(keywords), self._pick(_NEUTRAL_NAMES + _STATE_NAMES)], 2
        )
        value = "-".join(parts) if self._by_chance(0.4) else self._pick(keywords)
        attribute = (
            "class"
            if tag == "section" and "-" in value
            else self._pick(["class", "class", "id"])
        )
        return f"<{tag}{'' if self._by_chance(bare) else f' {attribute}={value}'}>{content}</{tag}>"

    def _prose(self) -> str:
        heading = self._pick(
            ["", "", "", "<h1>{}</h1>", "<h2>{}</h2>", "<h3>{}</h3>"]
        ).format(self._words(1, 4))
        return heading + self._pick(["<p>{}</p>", "<p>{}</p>", "{}"]).format(
            self._words(1, self._pick([8, 40, 250]))
        )

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li><a>{self._words(1, 4)}</a></li>' for _ in range(self._rng.randint(1, 3)))}</ul>"

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text. Only the word count and the uniqueness of each line matter."""
        return " ".join(
            [f"filler{next(self._numbers)}"] * self._rng.randint(min_words, max_words)
        )

    def _by_chance(self, probability: float) -> bool:
        return self._rng.random() < probability
