SELECT domain, make_timestamp(epoch_us(created_at)) AS created_at FROM stored_domains
UNION ALL
SELECT * FROM {{domains_first_seen}} WHERE domain NOT IN (SELECT domain FROM stored_domains)
