-- uses: checked_export_lines
WITH steps(step, feed) AS (
    VALUES (1, 'crm_cust_info'), (2, 'crm_prd_info'), (3, 'crm_sales_details'),
        (4, 'erp_loc_a101'), (5, 'erp_cust_az12'), (6, 'erp_px_cat_g1v2')
),
files AS (
    SELECT feed, file_name, count(*) - count(reason) AS good, count(reason) AS bad
    FROM checked_export_lines
    GROUP BY ALL
)
SELECT step, feed AS table_name, feed NOT IN (SELECT feed FROM export_lines) AS has_no_file,
    coalesce(sum(good), 0)::BIGINT AS good_lines, coalesce(sum(bad), 0)::BIGINT AS bad_lines,
    coalesce(max(bad), 0) AS most_bad_lines
FROM steps LEFT JOIN files USING (feed)
GROUP BY step, feed
