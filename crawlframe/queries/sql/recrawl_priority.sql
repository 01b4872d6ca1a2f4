SELECT url, count(*) - 1 AS n_checks, count(*) FILTER (differs) AS n_changes,
       ln((n_checks + 0.5) / (n_checks - n_changes + 0.5))
           / ((epoch_us(max(saved_at)) - epoch_us(min(saved_at))) / 86400e6 / n_checks) AS changes_per_day,
       1 - exp(-changes_per_day * (epoch_us(max(newest)) - epoch_us(max(saved_at))) / 86400e6) AS p_stale
FROM (
    SELECT *, max(saved_at) OVER () AS newest,
           body != lag(body) OVER (PARTITION BY url ORDER BY saved_at, put_id) AS differs
    FROM page_store
)
GROUP BY url
HAVING min(saved_at) < max(saved_at)
