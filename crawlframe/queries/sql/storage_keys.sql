SELECT url, store_key, count(*) OVER (PARTITION BY store_key) AS n_sharing
FROM (
    SELECT DISTINCT url,
           regexp_replace(regexp_replace(url, '^http://', ''), '^https://', '') AS rest,
           rest || CASE WHEN rest LIKE '%/' THEN 'index.html'
                        WHEN rest NOT LIKE '%.%' THEN '/index.html' ELSE '' END AS store_key
    FROM candidates
    WHERE url != ''
)
