-- uses: tidied_customer_records
SELECT * EXCLUDE (staleness), count(*) OVER (PARTITION BY cst_id) AS records_seen
FROM tidied_customer_records
WHERE delivered_at IS NOT NULL
QUALIFY staleness = min(staleness) OVER (PARTITION BY cst_id)
