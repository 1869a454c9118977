-- uses: enrich_demographics
SELECT cst_id AS customer_id, cst_gndr AS crm_gender, max(gen) FILTER (gen <> cst_gndr) AS erp_gender,
    count(*) FILTER (gen <> cst_gndr) AS conflicting_rows, count(*) FILTER (gen = cst_gndr) AS agreeing_rows
FROM enrich_demographics
WHERE cst_gndr <> 'n/a' AND gen <> 'n/a'
GROUP BY cst_id, cst_gndr
HAVING conflicting_rows > 0
