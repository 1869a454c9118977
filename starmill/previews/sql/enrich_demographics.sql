-- uses: silver_customers, silver_demographics
SELECT * EXCLUDE (cid)
FROM silver_customers LEFT JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
