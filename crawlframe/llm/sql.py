"""Straightforward DuckDB reference queries for independently validating the output of some jobs on small datasets."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
)"""

HOST_QUALITY_SQL = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three_words
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
),
repeats AS (SELECT *, count(three_words) OVER (PARTITION BY doc_id, three_words) > 1 AS repeats FROM windows),
by_word AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word)) AS word_chars, count_if(covered) AS n_repeat_words
    FROM (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 2 PRECEDING) AS covered FROM repeats
    )
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, nullif(source, '') AS source,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        coalesce(n_words, 0) AS n_words,
        coalesce(word_chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0)::BIGINT AS n_repeat_words
    FROM documents LEFT JOIN by_word USING (doc_id)
),
ruled AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines)
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS failed
    FROM measured
),
hosts AS (SELECT source, count(*) AS n, count_if(failed) AS k FROM ruled WHERE source IS NOT NULL GROUP BY source),
prior AS (
    SELECT avg(k / n) AS mean,
        (var_samp(k / n) / nullif(mean * (1 - mean), 0) - avg(1 / n)) / nullif(1 - avg(1 / n), 0) AS correlation,
        if(correlation <= 0, 1000, least(greatest(1 / correlation - 1, 2), 1000)) AS strength
    FROM hosts
),
shrunk AS (SELECT source, (k + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, host_failure_rate
FROM ruled LEFT JOIN shrunk USING (source)
"""

DEDUPLICATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS repeats
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
