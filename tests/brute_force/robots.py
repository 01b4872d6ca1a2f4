"""Parse robots.txt line by line and match URLs against every rule."""

import re
from decimal import Decimal
from functools import cache
from urllib.parse import unquote

from tests.brute_force import urls

USER_AGENT = "crawlframe/1.0"


@cache
def rules(body: str) -> list[tuple[str, int, str, str]]:
    """Parse a robots.txt body into `(agent, line_no, directive, value)` tuples."""
    parsed_rules, agents, in_header = [], set(), False
    for line_no, line in enumerate(
        re.split("\r\n|\n|\r", body.removeprefix("\ufeff")), 1
    ):
        directive, colon, value = line.partition("#")[0].partition(":")
        directive, value = directive.strip(
            " \t"
        ).encode().lower().decode(), value.strip(" \t")
        if colon and directive == "user-agent":
            agents, in_header = (agents if in_header else set()) | {value.lower()}, True
            parsed_rules.append((value.lower(), line_no, directive, value))
        elif colon and directive in ("allow", "disallow", "crawl-delay"):
            in_header = False
            parsed_rules.extend((agent, line_no, directive, value) for agent in agents)
    return parsed_rules


@cache
def policy(body: str) -> list[tuple[str, int, str, str]]:
    matching_agents = [
        agent for agent, *_ in rules(body) if agent and USER_AGENT.startswith(agent)
    ]
    selected_agent = max(matching_agents, key=len, default="*")
    return [rule for rule in rules(body) if rule[0] == selected_agent]


def evaluate_rules(body: str, url: str) -> tuple[bool, int | None]:
    """Return whether the URL is allowed and the line number of the applied rule, if any. The URL must be valid."""
    path = unquote(urls.parse(url).path) or "/"
    matching_rules = [
        (len(value), directive == "allow", -line_no)
        for _, line_no, directive, value in policy(body)
        if directive in ("allow", "disallow")
        and value
        and _compile_pattern(value).match(path)
    ]
    return (
        (max(matching_rules)[1], -max(matching_rules)[2])
        if matching_rules
        else (True, None)
    )


def crawl_delay_ms(body: str) -> int | None:
    delays = [
        value for _, _, directive, value in policy(body) if directive == "crawl-delay"
    ]
    valid_delays = [
        value for value in delays if re.fullmatch(r"[0-9]{1,9}(\.[0-9]+)?", value)
    ]
    return int(Decimal(valid_delays[-1]) * 1000) if valid_delays else None


def delay_ms(body: str) -> int:
    return max(crawl_delay_ms(body) or 0, 1000)


@cache
def _compile_pattern(value: str) -> re.Pattern:
    escaped_parts = map(re.escape, value.removesuffix("$").split("*"))
    return re.compile(
        ".*".join(escaped_parts) + (r"\Z" if value.endswith("$") else ""), re.DOTALL
    )
