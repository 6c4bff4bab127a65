SELECT * FROM (SELECT r_regionkey, r_name, r_comment FROM raw_regions)
    AS staged (region_id, region_name, region_comment)
