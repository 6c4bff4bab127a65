-- What the marts show of a customer's account.
-- uses: places
SELECT c_custkey AS customer_id, c_name AS customer_name, c_mktsegment AS market_segment,
       nation_name, region_name, c_acctbal::DECIMAL(18, 2) AS customer_account_balance
FROM raw_customers LEFT JOIN places ON c_nationkey = n_nationkey
