SELECT DISTINCT * FROM crawl_log WHERE arrived_at <= ts + INTERVAL 10 MINUTE
