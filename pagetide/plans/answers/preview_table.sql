SELECT * FROM {{domains_first_seen}} ORDER BY domain LIMIT 5
