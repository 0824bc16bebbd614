SELECT DISTINCT domain FROM page_log WHERE domain <> '' ORDER BY domain
