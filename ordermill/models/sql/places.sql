-- Each nation with its region.
SELECT n_nationkey, n_name AS nation_name, r_name AS region_name
FROM raw_nations LEFT JOIN raw_regions ON n_regionkey = r_regionkey
