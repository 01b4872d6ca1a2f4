SELECT *, EXISTS (SELECT 1 FROM host_links r WHERE r.src_host = l.dst_host AND r.dst_host = l.src_host) AS is_mutual,
       count(*) OVER (PARTITION BY src_host) AS src_out_degree,
       count(*) OVER (PARTITION BY dst_host) AS dst_in_degree
FROM host_links l
