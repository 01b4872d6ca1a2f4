"""URL parsing and resolution."""

import random
from urllib.parse import unquote

from pyspark.sql.functions import when

from crawlframe.functions import urls
from tests.brute_force import urls as plain
from tests.helpers import assert_same_rows, make_df, collect_rows

# Examples from RFC 3986 section 5.4, resolved against http://a/b/c/d;p?q with fragments removed.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../": "http://a/",
    "../../../../g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}
WEB_EXAMPLES = {
    "q//r": "http://a/b/c/q//r",
    "/für,": "http://a/f%C3%BCr,",
    "/a b+c%2f(%FF)": "http://a/a%20b+c/%28%FF%29",
    "/a%2fb": "http://a/a%2fb",
    " /lead": "http://a/b/c/%20/lead",
    "HTTP://U@A.test:443/x/../y?A B": "http://U@A.test:443/y?A B",
    "mailto:ü x@a.test": "mailto:ü x@a.test",
    "?": "http://a/b/c/d;p?",
    "?%zz": "http://a/b/c/d;p?%zz",
    "/bad%zz": None,
    "/ok#100%": None,
    "http://a.test:x/": None,
    "/line\n": None,
    "1:2": None,
}
URL_PARTS = [
    *[
        "http://",
        "HTTPS://",
        "https://a.test",
        "mailto:",
        "//",
        "/",
        "/",
        "/",
        ".",
        "..",
        "../",
        "./",
        "a",
        "B.c",
    ],
    *[
        ":",
        ":80",
        ":443",
        "@",
        "[::1]",
        "[",
        "]",
        "?",
        "#",
        "%",
        "%2F",
        "%c3%bc",
        "%FF",
        "%ED%A0",
        " ",
        "ü",
        "😀",
    ],
    *["\n", "\x7f", "\u2028", "+", "&", "utm_a=1", "=", "(", "\\", "$1", "index.html"],
]


def random_urls(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    prefixes = ["", "", "/", "http://a.test", "https://a.test/d/"]
    return [
        rng.choice(prefixes) + "".join(rng.choices(URL_PARTS, k=rng.randrange(6)))
        for _ in range(count)
    ]


def test_resolution_examples(spark):
    examples = RFC_EXAMPLES | WEB_EXAMPLES
    links = make_df(
        spark,
        "base string, href string",
        [("http://a/b/c/d;p?q", href) for href in examples],
    )
    assert (
        dict(collect_rows(links.select("href", urls.resolve("base", "href"))))
        == examples
    )


def test_host_keeps_port_and_case_but_not_user_info(spark):
    examples = {
        "https://u:p@WWW.a_b.test:8080/x": "WWW.a_b.test:8080",
        "http://[2001:db8::1]/": "[2001:db8::1]",
        "http://a.test:/": "a.test:",
        "//a.test?x": "a.test",
        "mailto:x@a.test": "",
        "a.test/x": "",
        "": "",
        "http://a b/": None,
        "http://[::1]:x/": None,
        None: None,
    }
    df = make_df(spark, "url string", [(url,) for url in examples])
    assert dict(collect_rows(df.select("url", urls.host("url")))) == examples


def test_random_link_resolution_matches_reference(spark):
    pairs = list(zip(random_urls(1, 20_000), random_urls(2, 20_000)))
    resolved = make_df(spark, "base string, href string", pairs).withColumn(
        "target", urls.resolve("base", "href")
    )
    assert_same_rows(
        resolved, [(base, href, plain.resolve(base, href)) for base, href in pairs]
    )


def test_random_url_parsing_matches_reference(spark):
    samples = sorted(set(random_urls(3, 20_000)))
    actual = make_df(spark, "url string", [(url,) for url in samples]).select(
        "url",
        urls.host("url"),
        urls.storage_key("url"),
        when(urls.is_valid("url"), urls.decode_path("url")),
        when(
            urls.has_http_scheme("url") & (urls.host("url") != ""),
            urls.canonicalize_url("url"),
        ),
    )
    expected = [
        (
            url,
            plain.host(url),
            plain.storage_key(url),
            plain.parse(url) and (unquote(plain.parse(url).path) or "/"),
            plain.canonical(url) if plain.is_requestable(url) else None,
        )
        for url in samples
    ]
    assert_same_rows(actual, expected)


def test_very_long_url_does_not_cause_stack_overflow(spark):
    href = "/a%20b" * 3000 + "/.." * 2999
    links = make_df(spark, "base string, href string", [("http://a.test/", href)])
    assert collect_rows(links.select(urls.resolve("base", "href"))) == [
        ("http://a.test/a%20b/",)
    ]
