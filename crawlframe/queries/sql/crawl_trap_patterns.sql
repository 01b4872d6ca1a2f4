SELECT host, regexp_replace(path, '[0-9]+', '{n}', 'g') AS pattern, count(*) AS n_urls,
       count(*) / sum(count(*)) OVER (PARTITION BY host) AS host_share, min(url) AS example_url
FROM parsed_urls
WHERE host != '' AND url IN (SELECT url FROM candidates)
GROUP BY 1, 2
QUALIFY n_urls >= 20 AND host_share >= 0.25
