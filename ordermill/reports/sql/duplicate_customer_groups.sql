WITH RECURSIVE contacts AS (
    SELECT c_custkey, 'phone ' || regexp_replace(c_phone, '[^0-9]', '', 'g') AS contact
    FROM raw_customers
    WHERE regexp_matches(c_phone, '([0-9][^0-9]*){7}')
    UNION ALL
    SELECT c_custkey, 'address ' || translate(trim(c_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz')
    FROM raw_customers
    WHERE trim(c_address, ' ') <> ''
), reaches (customer_id, other) AS (
    SELECT c_custkey, c_custkey FROM raw_customers
    UNION
    SELECT customer_id, theirs.c_custkey
    FROM reaches
    JOIN contacts AS own ON own.c_custkey = other
    JOIN contacts AS theirs ON theirs.contact = own.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reaches GROUP BY customer_id
