SELECT s.host AS src_host, d.host AS dst_host, count(*) AS n_links, count(DISTINCT s.url) AS n_src_pages
FROM (SELECT DISTINCT parent_url, url FROM candidates) c
JOIN parsed_urls s ON s.url = c.parent_url
JOIN parsed_urls d ON d.url = c.url
WHERE s.host != '' AND d.host != '' AND s.host != d.host
GROUP BY ALL
