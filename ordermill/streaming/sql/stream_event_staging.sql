WITH parsed AS (
    SELECT DISTINCT * EXCLUDE (payload), TRY_CAST(payload AS JSON) AS document FROM order_events
)
SELECT * EXCLUDE (document),
       coalesce(json_type(document) = 'OBJECT'
                AND len(json_keys(document)) = list_unique(json_keys(document)), false)
           AS payload_ok,
       if(payload_ok AND json_type(document -> 'channel') = 'VARCHAR', document ->> 'channel', NULL)
           AS channel,
       if(payload_ok AND json_type(document -> 'photos') IN ('BIGINT', 'UBIGINT'),
          TRY_CAST(document ->> 'photos' AS BIGINT), NULL) AS photos
FROM parsed
