"""Parse downloaded robots.txt files and determine each URL's crawl permission and delay.

Matching follows RFC 9309. A missing, failed or unreadable file allows everything. Per-host windows and
arrays are safe here because they only cover the lines of one file, which already fit in a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr, lit, min_by, when

from crawlframe.functions import urls
from crawlframe.functions.sql import ascii_lower, evaluate_once, let, quote
from crawlframe.operators.addresses import filter_requestable_urls, with_host
from crawlframe.operators.skew import skew_join

USER_AGENT = "crawlframe/1.0"

# Minimum delay between requests to the same host, regardless of its robots.txt.
MIN_DELAY_MS = 1000

_RULES_PER_BLOCK = 32
_DIRECTIVE_PATTERN = quote(
    r"\A[ \t]*+(?i)(user-agent|allow|disallow|crawl-delay)[ \t]*+:([^#]*+)"
)
_SECONDS_PATTERN = quote(r"\A[0-9]{1,9}(\.[0-9]+)?\z")


def build_robots_urls(frontier: DataFrame, position: str = "item_id") -> DataFrame:
    """Build one `robots_url` per queued host, using the scheme of its first item."""
    hosts = (
        filter_requestable_urls(frontier)
        .groupBy("host")
        .agg(min_by("url", position).alias("first_url"), count("*").alias("n_items"))
    )
    robots_url = concat(
        urls.scheme("first_url"), lit("://"), "host", lit("/robots.txt")
    )
    return hosts.select("host", robots_url.alias("robots_url"), "n_items")


def robots_targets(frontier: DataFrame, robots_files: DataFrame) -> DataFrame:
    """Return the `build_robots_urls` rows for hosts whose robots.txt has never been requested."""
    return build_robots_urls(frontier).join(
        robots_files.select("host").distinct(), "host", "left_anti"
    )


def robots_rules(robots_files: DataFrame) -> DataFrame:
    """Parse each host's first download into `(host, agent, line_no, directive, value)` rows.

    `User-agent` lines are included so that groups without rules are preserved.
    """
    agents = "if(agent IS NULL, collect_set(agent) OVER (PARTITION BY host, group_no), array(agent))"
    lines = _parse_directive_groups(robots_files, newest=False).withColumn(
        "agents", expr(agents)
    )
    return lines.selectExpr(
        "host", "explode(agents) AS agent", "line_no", "directive", "value"
    )


def robots_policy(
    robots_files: DataFrame, user_agent: str = USER_AGENT, newest: bool = False
) -> DataFrame:
    """Select the rules for `user_agent` by longest prefix match on the agent name, falling back to `*`.

    A crawl caches each host's first download indefinitely; set `newest` to use the latest one instead.
    """
    match_length = f"""CASE WHEN agent = '*' THEN 0
        WHEN agent != '' AND startswith({quote(user_agent.lower())}, agent) THEN length(agent) END"""
    return (
        _parse_directive_groups(robots_files, newest)
        .withColumn(
            "chosen", expr(f"max_by(agent, {match_length}) OVER (PARTITION BY host)")
        )
        .withColumn(
            "binds", expr("bool_or(agent = chosen) OVER (PARTITION BY host, group_no)")
        )
        .where("binds AND coalesce(agent, chosen) = chosen")
        .selectExpr("host", "line_no", "chosen AS agent", "directive", "value")
    )


def build_host_policies(
    robots_files: DataFrame, user_agent: str = USER_AGENT, newest: bool = False
) -> DataFrame:
    """Build `(host, rules, crawl_delay_ms)` for `apply_robots` from the applicable rules and last valid crawl delay."""
    delay_ms = """bigint(concat(
        substring_index(value, '.', 1), rpad(regexp_extract(value, '[.]([0-9]+)', 1), 3, '0')))"""
    lines = robots_policy(robots_files, user_agent, newest).selectExpr(
        "host",
        "line_no",
        f"if(directive IN ('allow', 'disallow') AND value != '', {_compile_rule_sql()}, NULL) AS rule",
        f"if(directive = 'crawl-delay' AND value RLIKE {_SECONDS_PATTERN}, {delay_ms}, NULL) AS delay",
    )
    return lines.groupBy("host").agg(
        expr(_build_rule_blocks_sql("collect_list(rule)")).alias("rules"),
        expr(
            "max_by(delay, line_no) FILTER (WHERE delay IS NOT NULL) AS crawl_delay_ms"
        ),
    )


def with_policy(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Join policies on `host` and add `delay_ms`, the crawl delay with a floor of `MIN_DELAY_MS`."""
    joined = skew_join(df, policies, "host", "left")
    return joined.withColumn(
        "delay_ms", expr(f"greatest(crawl_delay_ms, {MIN_DELAY_MS})")
    )


def apply_robots(queue: DataFrame, policies: DataFrame) -> DataFrame:
    """Add `host`, `delay_ms`, `allowed` and the `rule_line` of the highest-precedence match to each `url`.

    An invalid URL has a null `host` and is not allowed.
    """
    queue_with_rules = with_policy(with_host(queue), policies).withColumn(
        "path", when(col("rules").isNotNull(), urls.decode_path("url"))
    )
    return evaluate_once(
        queue_with_rules, deciding=expr(_build_rule_match_sql("rules", "path"))
    ).selectExpr(
        *(name for name in queue.columns if name != "host"),
        "host",
        "delay_ms",
        "host IS NOT NULL AND NOT coalesce(deciding.disallows, false) AS allowed",
        "deciding.line_no AS rule_line",
    )


def _compile_rule_sql() -> str:
    """Build SQL for a rule struct: literal `prefix`, the `pieces` after each `*`, the `longest` piece and `verdict`.

    A trailing `$` becomes `#`, an end-of-path sentinel that no rule can contain. The smallest `verdict` takes
    precedence: the longest rule, then `Allow`, then the earliest line.
    """
    literals = r"split(regexp_replace(value, '[$]\\z', '#'), '[*]+')"
    segments = "slice(_literals, 2, size(_literals))"
    rule = f"""struct(
        _literals[0] AS prefix,
        {segments} AS pieces,
        array_max(transform({segments}, _piece -> struct(length(_piece) AS size, _piece AS text))).text AS longest,
        struct(-length(value) AS rank, directive = 'disallow' AS disallows, line_no) AS verdict)"""
    return let("_literals", literals, rule)


def _build_rule_blocks_sql(rules: str) -> str:
    """Build SQL to sort rules by prefix into blocks. Large sites have thousands of rules; lookups skip most blocks."""
    starts = f"sequence(1, greatest(size(_sorted), 1), {_RULES_PER_BLOCK})"
    slices = (
        f"transform({starts}, _start -> slice(_sorted, _start, {_RULES_PER_BLOCK}))"
    )
    block = """named_struct(
        'first', array_min(_some.prefix),
        'last', array_max(_some.prefix),
        'shortest', array_min(transform(_some, _rule -> length(_rule.prefix))),
        'rules', _some)"""
    return let(
        "_sorted", f"sort_array({rules})", f"transform({slices}, _some -> {block})"
    )


def _build_rule_match_sql(blocks: str, path: str) -> str:
    """Build SQL for the `verdict` of the highest-precedence rule matching a path, or null if none matches.

    Blocks can be pruned by range because a matching prefix sorts between any shorter prefix and the full path.
    """
    may_match = (
        "_block.first <= _path AND _block.last >= substr(_path, 1, _block.shortest)"
    )
    # Matching each segment at its first occurrence is always correct, so no backtracking is needed.
    segments_in_order = """aggregate(_rule.pieces, length(_rule.prefix) + 1,
        (_from, _piece) -> nullif(locate(_piece, _path, _from), 0) + length(_piece)) IS NOT NULL"""
    matches = f"""if(_rule.longest IS NULL, startswith(_path, _rule.prefix),
        contains(_path, _rule.longest) AND startswith(_path, _rule.prefix) AND {segments_in_order})"""
    best_block_match = f"if({may_match}, array_min(filter(_block.rules, _rule -> {matches}).verdict), NULL)"
    # A `#` inside the path can safely become a line feed, since only a wildcard can match either.
    terminated_path = rf"concat(replace({path}, '#', '\n'), '#')"
    return let(
        "_path",
        terminated_path,
        f"array_min(transform({blocks}, _block -> {best_block_match}))",
    )


def _parse_directive_groups(robots_files: DataFrame, newest: bool) -> DataFrame:
    """Parse one download per host into directives numbered by group. `agent` is set only on `User-agent` lines."""
    agg_func = "max_by" if newest else "min_by"
    files = robots_files.groupBy("host").agg(
        expr(
            f"{agg_func}(if(status_code = 200, body, NULL), struct(fetched_at, fetch_id)) AS body"
        )
    )
    lines = r"split(regexp_replace(body, '\\A\\x{FEFF}', ''), '\\r\\n|\\n|\\r')"
    # Use an ASCII fast path: the JVM takes seconds to load Unicode case tables, and non-ASCII agents are rare.
    agent = (
        f"if(length(value) = octet_length(value), {ascii_lower('value')}, lower(value))"
    )
    file_window = "OVER (PARTITION BY host ORDER BY line_no)"
    return (
        files.selectExpr("host", f"posexplode({lines}) AS (pos, line)")
        .where(f"line RLIKE {_DIRECTIVE_PATTERN}")
        .selectExpr(
            "host",
            "pos + 1 AS line_no",
            f"{ascii_lower(f'regexp_extract(line, {_DIRECTIVE_PATTERN}, 1)')} AS directive",
            rf"btrim(regexp_extract(line, {_DIRECTIVE_PATTERN}, 2), ' \t') AS value",
        )
        .selectExpr("*", f"if(directive = 'user-agent', {agent}, NULL) AS agent")
        .selectExpr(
            "*",
            f"agent IS NOT NULL AND lag(agent) {file_window} IS NULL AS opens_group",
        )
        .selectExpr("*", f"count_if(opens_group) {file_window} AS group_no")
    )
