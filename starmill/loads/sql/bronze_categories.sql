-- uses: checked_export_lines
SELECT fields[1] AS id, fields[2] AS cat, fields[3] AS sub_cat, fields[4] AS maintenance
FROM checked_export_lines
WHERE feed = 'erp_px_cat_g1v2' AND reason IS NULL
