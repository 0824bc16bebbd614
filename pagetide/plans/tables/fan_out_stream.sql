SELECT * EXCLUDE (origin) FROM {{keyed_tables_by_origin}} WHERE origin = 'topic'
