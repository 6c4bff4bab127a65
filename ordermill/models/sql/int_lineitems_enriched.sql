-- The unit price is paid / units and the gap is short / units, both in cents.
-- uses: stg_lineitems, places
WITH fractions AS (
    SELECT * EXCLUDE (ship_instructions, line_comment),
           if(quantity <> 0, (quantity * 100)::HUGEINT, 1) AS units,
           if(quantity <> 0, (gross_amount * 100)::HUGEINT * 100, 0) AS paid
    FROM stg_lineitems
), priced AS (
    SELECT fractions.*, p_name AS part_name, p_brand AS brand, p_type AS part_type,
           p_retailprice AS retail_price, (p_retailprice * 100)::HUGEINT * units - paid AS short
    FROM fractions LEFT JOIN raw_products ON part_id = p_partkey
)
SELECT priced.* EXCLUDE (units, paid, short),
       ((sign(paid) * sign(units) * ((2 * abs(paid) + abs(units)) // (2 * abs(units))))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS actual_unit_price,
       ((sign(short) * sign(units) * ((2 * abs(short) + abs(units)) // (2 * abs(units))))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS discount_vs_retail,
       s_name AS supplier_name, nation_name AS supplier_nation, region_name AS supplier_region
FROM priced
LEFT JOIN raw_suppliers ON supplier_id = s_suppkey
LEFT JOIN places ON s_nationkey = n_nationkey
