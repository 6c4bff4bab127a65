-- An account acts as the customer's earliest pull. Each column takes the last value that was set.
WITH pulls AS (
    SELECT DISTINCT pull_id, c_custkey, pulled_at, TRY_CAST(payload AS JSON) AS document
    FROM customer_pulls
), documents AS (
    SELECT c_custkey, pull_id, pulled_at, document
    FROM pulls LEFT JOIN raw_customers USING (c_custkey)
    WHERE c_custkey IS NOT NULL AND (loaded_at IS NULL OR pulled_at > loaded_at)
      AND json_type(document) = 'OBJECT'
      AND len(json_keys(document)) = list_unique(json_keys(document))
    UNION ALL
    SELECT c_custkey, NULL, loaded_at, to_json(raw_customers) FROM raw_customers
), latest AS (
    SELECT DISTINCT ON (c_custkey, field) c_custkey, field, document ->> field AS value
    FROM (
        SELECT *, unnest(['c_name', 'c_address', 'c_phone', 'c_mktsegment', 'c_email']) AS field
        FROM documents
    )
    WHERE json_type(document -> field) IN ('VARCHAR', 'NULL')
    ORDER BY c_custkey, field, pulled_at DESC, pull_id DESC
), counted AS (
    SELECT c_custkey, count(pull_id) AS pulls_applied,
           CASE count(pull_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END
               AS action
    FROM documents
    GROUP BY c_custkey
)
SELECT c_custkey AS customer_id,
       max(value) FILTER (field = 'c_name') AS customer_name,
       max(value) FILTER (field = 'c_address') AS customer_address,
       max(value) FILTER (field = 'c_phone') AS phone,
       max(value) FILTER (field = 'c_mktsegment') AS market_segment,
       max(value) FILTER (field = 'c_email') AS email,
       pulls_applied, action
FROM counted LEFT JOIN latest USING (c_custkey)
GROUP BY ALL
