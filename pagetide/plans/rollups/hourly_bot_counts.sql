SELECT time_start, domain, created_by_bots FROM {{backfill_hourly_counts}} WHERE created_by_bots > 0
