SELECT host, count(DISTINCT url) AS n_seen,
       count(DISTINCT url) FILTER (ok AND op = 'robots') AS n_allowed,
       count(DISTINCT url) FILTER (ok AND op = 'fetch') AS n_fetched,
       count(DISTINCT url) FILTER (ok AND op = 'upload') AS n_stored,
       count(DISTINCT url) FILTER (ok AND op = 'download') AS n_loaded,
       count(DISTINCT url) FILTER (ok AND op = 'parse') AS n_parsed,
       count(DISTINCT url) FILTER (ok AND op IN ('upload', 'parse')) - n_parsed AS n_stranded
FROM crawl_log
WHERE host IS NOT NULL AND url IS NOT NULL
GROUP BY host
