SELECT * FROM {{drop_incomplete}}
