SELECT time_start, domain, page_count FROM {{backfill_hourly_counts}}
