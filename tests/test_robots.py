"""Tests for robots.txt rule evaluation, crawl delays and the resulting politeness schedule."""

import random

from crawlframe.operators.politeness import politeness_slots
from crawlframe.operators.robots import apply_robots, build_host_policies, robots_policy
from tests.brute_force import robots as plain
from tests.helpers import assert_same_rows, at, make_df, collect_rows


def evaluate_robots_cases(spark, cases: list[tuple[str, str]]) -> list[tuple]:
    """Return `(allowed, rule_line, delay_ms)` for each `(robots.txt body, path)` case."""
    robots_files = make_df(
        spark,
        "robots_files",
        [(n, f"h{n}", at(0), 200, body) for n, (body, _) in enumerate(cases)],
    )
    queue = make_df(
        spark,
        "n int, url string",
        [(n, f"http://h{n}{path}") for n, (_, path) in enumerate(cases)],
    )
    return collect_rows(
        apply_robots(queue, build_host_policies(robots_files))
        .orderBy("n")
        .select("allowed", "rule_line", "delay_ms")
    )


def test_rule_matching_examples(spark):
    examples = {
        ("Disallow: /p/\nAllow: /p/ok", "/p/ok"): (True, 3),
        ("Disallow: /p/\nAllow: /p/ok", "/p/no"): (False, 2),
        ("Disallow: /p\nAllow: /p", "/p"): (True, 3),
        ("Disallow: /*.pdf$", "/a.pdf?x=1"): (False, 2),
        ("Disallow: /*.pdf$", "/a.pdf%0A"): (True, None),
        ("Disallow: /s?q=", "/s?q=1"): (True, None),
        ("Disallow: /für+", "/f%C3%BCr+"): (False, 2),
        ("Disallow: /$", ""): (False, 2),
        ("Disallow: /p$", "/p%23"): (True, None),
        ("Disallow: /p*q$", "/p%23qq"): (False, 2),
        ("Disallow: /ab*b*", "/ab"): (True, None),
        ("Disallow: *b*a", "/ab"): (True, None),
        ("Disallow: /\nUser-agent: CrawlFrame", "/x"): (True, None),
        ("Disallow: /" + "*a" * 40 + "b", "/" + "a" * 2000): (True, None),
    }
    results = evaluate_robots_cases(
        spark, [(f"User-agent: *\n{rules}", path) for rules, path in examples]
    )
    assert [result[:2] for result in results] == list(examples.values())


def test_random_files_match_reference_implementation(spark):
    rng = random.Random(0)

    def generate_line() -> str:
        pattern = "".join(
            rng.choices(
                ["/", "/", "a", "b", "*", "*", "$", ".", "\\E", "[", "ü"],
                k=rng.randrange(4),
            )
        )
        agent = rng.choice(
            ["*", "*", "Crawl", "crawlframe/1.0", "crawlframe/1.01", "", "Ü"]
        )
        delay = rng.choice(
            ["3", "1.0019", "999999999.9", "1234567890", ".5", "5.", "-1", "1e3", "٣"]
        )
        directives = [
            f"User-agent: {agent}",
            f"ALLOW:{pattern}",
            f"\tDisallow : {pattern} #x",
            f"Crawl-delay: {delay}",
        ]
        return rng.choice([*directives, *directives, "", "Disallow /", "#Disallow: /"])

    def generate_path() -> str:
        return "/" + "".join(
            rng.choices(
                ["/", "a", "b", "$", ".", "*", "%C3%BC", "%5CE", "["],
                k=rng.randrange(4),
            )
        )

    cases = [
        (
            rng.choice(["\n", "\r", "\r\n"]).join(generate_line() for _ in range(14)),
            generate_path(),
        )
        for _ in range(3000)
    ]
    expected = [
        (*plain.evaluate_rules(body, f"http://h{path}"), plain.delay_ms(body))
        for body, path in cases
    ]
    assert evaluate_robots_cases(spark, cases) == expected


def test_long_files_match_reference_implementation(spark):
    rng = random.Random(1)

    def generate_path(alphabet: str, lengths: range) -> str:
        return "/" + "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    cases = []
    for alphabet, lengths in [
        ("abcdü😀", range(1, 7)),
        ("abcdü😀", range(4, 7)),
        ("abcdü😀*$", range(3, 7)),
    ]:
        rules = (
            f"{rng.choice(['Allow', 'Disallow'])}: {generate_path(alphabet, lengths)}"
            for _ in range(700)
        )
        body = "\n".join(["User-agent: *", *rules])
        cases += [(body, generate_path("abcdü😀", range(8))) for _ in range(100)]
    expected = [plain.evaluate_rules(body, f"http://h{path}") for body, path in cases]
    assert [result[:2] for result in evaluate_robots_cases(spark, cases)] == expected


def test_policy_uses_matching_user_agent_and_earliest_download(spark):
    body = "User-agent: *\nDisallow: /all\nUser-agent: o'brien\nDisallow: /own"
    robots_files = make_df(
        spark,
        "robots_files",
        [(2, "h", at(0), 200, body), (1, "h", at(1), 200, "User-agent: O'Brien")],
    )
    applicable_rules = robots_policy(robots_files, "O'Brien/2").select("agent", "value")
    assert_same_rows(applicable_rules, [("o'brien", "o'brien"), ("o'brien", "/own")])


def test_slots_respect_ready_time_and_crawl_delay(spark, tiny_chunks):
    ready_times = [0, 0, 0.5, 9, 9.1]
    items = [(n, "a", 1000, at(second)) for n, second in enumerate(ready_times)] + [
        (9, "b", 5000, at(0))
    ]
    items_df = make_df(
        spark, "item_id int, host string, delay_ms bigint, ready_at timestamp", items
    )
    slots = politeness_slots(items_df, "ready_at", ["item_id"]).select(
        "item_id", "slot", "start_at"
    )
    assert_same_rows(
        slots,
        [
            *((n, n, at(second)) for n, second in enumerate([0, 1, 2, 9, 10])),
            (9, 0, at(0)),
        ],
    )
