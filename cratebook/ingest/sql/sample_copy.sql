SELECT r_regionkey, r_name, r_comment FROM raw_region LIMIT 100
