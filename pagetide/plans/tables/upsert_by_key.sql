SELECT * FROM {{upsert_pages}}
