-- uses: tidied_customer_records
SELECT * EXCLUDE (delivered_at, staleness)
FROM tidied_customer_records
WHERE delivered_at IS NULL
QUALIFY staleness = min(staleness) OVER (PARTITION BY cst_id)
