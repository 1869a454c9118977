-- uses: tidied_customer_records
SELECT * EXCLUDE (delivered_at, staleness),
    CASE
        WHEN NOT bool_or(delivered_at IS NULL) OVER (PARTITION BY cst_id) THEN 'inserted'
        WHEN delivered_at IS NULL THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM tidied_customer_records
QUALIFY staleness = 1
