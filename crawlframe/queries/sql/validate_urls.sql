SELECT url, is_valid, scheme, host FROM parsed_urls WHERE url IN (SELECT url FROM candidates)
