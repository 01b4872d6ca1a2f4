SELECT url, depth, false AS is_new FROM visited
UNION ALL
SELECT url, min(depth), true FROM candidates WHERE url != '' AND url NOT IN (SELECT url FROM visited) GROUP BY url
