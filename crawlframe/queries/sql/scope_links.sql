SELECT DISTINCT candidate_id, s.host AS src_host, d.host AS dst_host,
       s.is_valid AND d.is_valid AND c.url != '' AND s.host = d.host AS keep_same_host,
       s.is_valid AND d.is_valid AND c.url != '' AS keep_cross_domain
FROM candidates c
JOIN parsed_urls s ON s.url = c.parent_url
JOIN parsed_urls d ON d.url = c.url
