-- uses: checked_export_lines
SELECT fields[1] AS cid, try_cast(fields[2] AS DATE) AS bdate, fields[3] AS gen
FROM checked_export_lines
WHERE feed = 'erp_cust_az12' AND reason IS NULL
