WITH referrers AS (SELECT *, count(*) OVER (PARTITION BY dst_host) AS n FROM host_links)
SELECT a.dst_host AS host_a, b.dst_host AS host_b, count(*) AS n_common,
       n_common / (a.n + b.n - n_common) AS similarity
FROM referrers a JOIN referrers b ON a.src_host = b.src_host AND a.dst_host < b.dst_host
GROUP BY a.dst_host, b.dst_host, a.n, b.n
HAVING n_common >= 3 AND similarity >= 0.25
