SELECT * FROM (SELECT n_nationkey, n_name, n_regionkey, n_comment FROM raw_nations)
    AS staged (nation_id, nation_name, region_id, nation_comment)
