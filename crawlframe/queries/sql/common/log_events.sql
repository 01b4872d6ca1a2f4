SELECT DISTINCT * FROM crawl_log
