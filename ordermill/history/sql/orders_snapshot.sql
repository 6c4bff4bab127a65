WITH opening AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_extracts)
    WINDOW sightings AS (PARTITION BY o_orderkey ORDER BY extracted_at)
    QUALIFY row_number() OVER sightings = 1
         OR o_orderstatus IS DISTINCT FROM lag(o_orderstatus) OVER sightings
         OR o_totalprice IS DISTINCT FROM lag(o_totalprice) OVER sightings
)
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
       o_totalprice::DECIMAL(18, 2) AS order_total_price, o_orderdate AS order_date,
       o_orderpriority AS order_priority, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY o_orderkey ORDER BY extracted_at) AS valid_to
FROM opening
