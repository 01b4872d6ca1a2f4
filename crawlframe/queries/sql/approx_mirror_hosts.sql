WITH paths AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS n
    FROM (SELECT DISTINCT host, path_and_query FROM parsed_urls JOIN candidates USING (url) WHERE host != '')
    QUALIFY n >= 10
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS similarity
FROM paths a JOIN paths b ON a.path_and_query = b.path_and_query AND a.host < b.host
GROUP BY a.host, b.host, a.n, b.n
HAVING 10 * n_shared >= 7 * (a.n + b.n - n_shared)
