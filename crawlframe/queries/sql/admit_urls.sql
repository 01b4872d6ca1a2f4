SELECT url, min(depth) AS depth, min(found_at) AS first_found_at, count(DISTINCT candidate_id) AS n_offers
FROM candidates
WHERE url != '' AND url NOT IN (SELECT url FROM visited)
GROUP BY url
