"""Expected output schema for each job."""

OUTPUT_SCHEMAS = {
    "seed_frontier": "url string, depth int, times_listed bigint, admitted boolean",
    "run_frontier": "queue_pos bigint, url string, depth int, pushed_round int, popped_round int",
    "export_sitemaps": "loc string, site string, lastmod timestamp, file_no int",
    "prune_archive": (
        "put_id bigint, url string, store_key string, saved_at timestamp, kept boolean, n_bytes bigint, "
        "body_sha256 string"
    ),
    "merge_visited": "url string, depth int, is_new boolean",
    "fetch_stage": (
        "url string, depth int, host string, outcome string, status_code int, n_attempts int, reason string, "
        "store_key string"
    ),
    "classify_outcomes": (
        "url string, depth int, host string, outcome string, status_code int, n_attempts int, reason string, "
        "store_key string"
    ),
    "page_manifest": "url string, store_key string, depth int",
    "dead_letters": "url string, depth int, reason string",
    "discover_urls": "url string, depth int, parent_url string",
    "discover_urls_cross_domain": "url string, depth int, only_external boolean",
    "crawl": "url string, depth int, outcome string, n_attempts int",
    "crawl_cross_domain": "url string, host string, depth int, outcome string",
    "crawl_with_parser": "url string, depth int, outcome string, parse_failed boolean, text string, n_links bigint",
    "record_crawl_events": "kind string, host string, ok boolean, status_code int, n_events bigint, links_found bigint",
    "refresh_archive": (
        "url string, outcome string, status_code int, change string, n_captures bigint, body_sha256 string, "
        "n_new_links bigint"
    ),
    "crawl_resume": "url string, depth int, outcome string, was_queued boolean",
    "dead_letter_triage": (
        "host string, cause string, n_letters bigint, n_urls bigint, first_at timestamp, last_at timestamp"
    ),
    "dead_letter_replay": "url string, depth int, cause string, n_letters bigint",
    "lost_url_recovery": "url string, action string, depth int, store_key string",
    "validate_urls": "url string, is_valid boolean, scheme string, host string",
    "scope_links": (
        "candidate_id bigint, src_host string, dst_host string, keep_same_host boolean, keep_cross_domain boolean"
    ),
    "storage_keys": "url string, store_key string, n_sharing bigint",
    "admit_urls": "url string, depth int, first_found_at timestamp, n_offers bigint",
    "approx_seen_filter": "url string, maybe_seen boolean",
    "next_batch": "item_id bigint, batch_pos int, url string, depth int",
    "robots_targets": "host string, robots_url string, n_items bigint",
    "robots_rules": "host string, agent string, line_no int, directive string, value string",
    "robots_policy": "host string, line_no int, agent string, directive string, value string",
    "robots_filter": "item_id bigint, url string, host string, allowed boolean, rule_line int",
    "host_delays": "host string, crawl_delay_ms bigint, delay_ms bigint, n_urls bigint, drain_ms bigint",
    "politeness_slots": "item_id bigint, host string, delay_ms bigint, slot bigint, start_at timestamp",
    "fetch_archived": (
        "url string, attempt int, depth int, captured boolean, status_code int, content_type string, "
        "body_sha256 string, error string"
    ),
    "settle_attempts": (
        "url string, response_id bigint, succeeded boolean, status_code int, error string, n_attempts int, "
        "total_ms bigint"
    ),
    "retry_backoff": (
        "url string, attempt int, base_ms bigint, total_base_ms bigint, wait_ms bigint, total_wait_ms bigint"
    ),
    "extract_links": "url string, pos int, href string",
    "extract_text": "url string, text string",
    "resolve_links": "src_url string, pos int, href string, dst_url string",
    "parse_with": "page_id bigint, failed boolean, text string, links array<string>, error string",
    "discover_from_page_table": "url string, depth int, n_pages bigint",
    "text_corpus": "text_sha256 string, text string, url string, n_copies bigint",
    "duplicate_titles": "host string, title string, n_pages bigint, example_url string",
    "secret_scan": "url string, pattern string, n_matches bigint, n_distinct bigint",
    "secret_exposure_spans": (
        "pattern string, secret_sha256 string, n_urls bigint, first_seen timestamp, last_seen timestamp, "
        "n_still_exposed bigint"
    ),
    "site_graph": "url string, in_degree bigint, out_degree bigint, external_in bigint, is_stored boolean",
    "orphan_pages": "url string, host string, n_external bigint",
    "broken_links": (
        "src_url string, dst_url string, status_code int, error string, n_links bigint, is_internal boolean"
    ),
    "redirect_chains": (
        "url string, n_hops int, final_url string, has_loop boolean, is_permanent boolean, n_linking_pages bigint"
    ),
    "anchor_texts": "dst_url string, anchor_rank int, anchor string, n_pages bigint",
    "write_pages": (
        "store_key string, url string, saved_at timestamp, n_bytes bigint, body_sha256 string, change string"
    ),
    "publish_page_objects": "store_key string, status string, n_bytes bigint, body_sha256 string",
    "load_pages": (
        "claim_id bigint, url string, store_key string, depth int, status string, n_bytes bigint, body_sha256 string"
    ),
    "archive_key_conflicts": "store_key string, n_below bigint, example_key string",
    "archive_snapshot": "url string, put_id bigint, saved_at timestamp, body_sha256 string, changed_since boolean",
    "page_change_history": (
        "url string, version int, valid_from timestamp, valid_to timestamp, n_captures bigint, body_sha256 string"
    ),
    "archive_link_replay": "put_id bigint, dst_url string, target_put_id bigint, skew_ms bigint",
    "link_changes": "put_id bigint, dst_url string, src_url string, changed_at timestamp, change string",
    "recrawl_priority": "url string, n_checks bigint, n_changes bigint, changes_per_day double, p_stale double",
    "read_crawl_records": (
        "line_id bigint, queue_name string, is_bad boolean, url string, depth int, store_key string, reason string, "
        "recorded_at timestamp"
    ),
    "write_crawl_records": "queue_name string, url string, depth int, detail string, payload string",
    "pages_fetched": "node string, hour_start timestamp, n_fetched bigint, running_total bigint",
    "fetch_errors": (
        "host string, status_code int, error_type string, n_errors bigint, n_urls bigint, last_at timestamp"
    ),
    "robots_blocked": "host string, n_checked bigint, n_blocked bigint, blocked_share double",
    "parse_yield": "host string, day date, pages_parsed bigint, links_found bigint, linkless_pages bigint",
    "storage_errors": "op string, hour_start timestamp, n_calls bigint, n_errors bigint, error_share double",
    "latency_histogram": "node string, op string, le string, bucket_count bigint, total_count bigint, sum_ms bigint",
    "approx_latency_quantiles": "host string, op string, n bigint, p50_ms bigint, p90_ms bigint, p99_ms bigint",
    "crawl_funnel": (
        "host string, n_seen bigint, n_allowed bigint, n_fetched bigint, n_stored bigint, n_loaded bigint, "
        "n_parsed bigint, n_stranded bigint"
    ),
    "host_outages": (
        "first_event_id bigint, host string, started_at timestamp, last_failed_at timestamp, n_failures bigint, "
        "wasted_ms bigint, recovered_at timestamp"
    ),
    "politeness_audit": (
        "host string, delay_ms bigint, n_fetches bigint, n_violations bigint, n_cross_node bigint, min_gap_ms bigint"
    ),
    "robots_change_audit": "url string, host string, allowed_now boolean, rule_line int, n_captures bigint",
    "retry_payoff": "first_status int, n_urls bigint, n_rescued bigint, n_retries bigint, retry_ms bigint",
    "content_type_audit": "media_type string, n_pages bigint, n_bytes bigint, n_with_links bigint, n_not_utf8 bigint",
    "queue_depth": "queue_name string, interval_end timestamp, net_change bigint, depth bigint",
    "queue_wait_times": (
        "queue_name string, hour_start timestamp, n_entries bigint, n_waiting bigint, p50_ms bigint, p95_ms bigint, "
        "max_ms bigint"
    ),
    "host_graph": (
        "src_host string, dst_host string, n_links bigint, n_src_pages bigint, is_mutual boolean, "
        "src_out_degree bigint, dst_in_degree bigint"
    ),
    "related_hosts": "host_a string, host_b string, n_common bigint, similarity double",
    "page_rank": "url string, out_degree bigint, score double",
    "host_hubs_authorities": "host string, hub double, authority double",
    "click_depth": "url string, host string, clicks int, via_url string",
    "host_components": "host string, component string, n_hosts bigint",
    "host_strong_components": "host string, component string, n_hosts bigint, role string",
    "host_communities": "host string, community string, n_hosts bigint, internal_share double",
    "crawl_trap_patterns": "host string, pattern string, n_urls bigint, host_share double, example_url string",
    "url_variant_groups": "canonical string, n_variants bigint, preferred_url string",
    "approx_mirror_hosts": "host_a string, host_b string, n_shared bigint, similarity double",
    "approx_distinct_urls": "host string, period string, approx_urls bigint",
    "approx_top_targets": "url string, offer_rank int, approx_offers bigint",
    "predict_fetch_failure": "event_id bigint, failed boolean, p_fail double",
    "predict_fetch_duration": "event_id bigint, duration_ms bigint, predicted_ms double",
    "detect_soft_404": "put_id bigint, subset string, label boolean, score double",
    "stream_admit": "url string, candidate_id bigint, depth int",
    "stream_politeness": "item_id bigint, host string, start_at timestamp",
    "stream_fetch": (
        "item_id bigint, url string, depth int, outcome string, status_code int, n_attempts int, reason string, "
        "store_key string"
    ),
    "stream_parse": "claim_id bigint, url string, depth int, n_links bigint",
    "stream_crawl": "url string, depth int, outcome string",
    "stream_archive_upsert": (
        "store_key string, put_id bigint, url string, saved_at timestamp, body_sha256 string, n_writes bigint"
    ),
    "stream_metrics": (
        "window_start timestamp, pages_fetched bigint, fetch_errors bigint, robots_blocked bigint, "
        "upload_errors bigint, download_errors bigint, pages_parsed bigint, links_found bigint"
    ),
    "stream_queue_depth": (
        "queue_name string, n_pushed bigint, n_popped bigint, depth bigint, n_waiting bigint, "
        "oldest_waiting_at timestamp"
    ),
    "stream_handoff_lag": "event_id bigint, url string, lag_ms bigint, stalled boolean",
    "stream_host_sessions": "host string, started_at timestamp, last_at timestamp, n_fetches bigint, n_failed bigint",
    "stream_error_alerts": "host string, window_start timestamp, n_fetches bigint, n_failed bigint, n_throttled bigint",
}
