SELECT * FROM {{insert_new_domains}}
