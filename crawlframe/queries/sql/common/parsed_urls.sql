-- Each distinct URL among the offers and the queue; scheme and host are null for an invalid one.
WITH parts AS (
    SELECT url,
           regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*):', 1) AS written_scheme,
           regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS authority,
           regexp_extract(authority, '[^@]*$') AS written_host,
           regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^#]*)', 1) AS path_and_query,
           regexp_replace(url, '^([^?#]*)\?[^#]*', '\1') AS outside_query,
           NOT (regexp_matches(split_part(url, '#', 1), '[\x00-\x1f\x7f]')
                OR contains(regexp_replace(outside_query, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
                OR contains(authority, ' ')
                OR regexp_matches(regexp_replace(written_host, '\[[^\]]*\]', 'x', 'g'), ':[^:]*[^:0-9][^:]*$')
                OR (written_scheme = '' AND regexp_matches(url, '^[^/?#]*:'))) AS is_valid
    FROM (SELECT url FROM candidates UNION SELECT parent_url FROM candidates UNION SELECT url FROM frontier)
    WHERE url IS NOT NULL
)
SELECT url, is_valid, path_and_query, split_part(path_and_query, '?', 1) AS path,
       CASE WHEN is_valid THEN lower(written_scheme) END AS scheme,
       CASE WHEN is_valid THEN written_host END AS host
FROM parts
