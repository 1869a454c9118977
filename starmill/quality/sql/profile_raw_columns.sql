WITH cells(table_name, column_name, cell) AS (
    SELECT 'crm_cust_info', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM crm_cust_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_prd_info', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM crm_prd_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_sales_details', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM crm_sales_details) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_cust_az12', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM erp_cust_az12) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_loc_a101', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM erp_loc_a101) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_px_cat_g1v2', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM erp_px_cat_g1v2) ON COLUMNS(*))
),
counted AS (SELECT table_name, column_name, cell[1] AS value, count(*) AS frequency FROM cells GROUP BY ALL),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (
        'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
    )
)
SELECT table_name, column_name, coalesce(sum(frequency), 0)::BIGINT AS row_count,
    coalesce(sum(frequency) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
    coalesce(max(frequency) FILTER (value IS NOT NULL), 0) AS top_count,
    if(is_text, coalesce(max(length(value)), 0), NULL)::INT AS max_length,
    if(is_text, coalesce(sum(frequency) FILTER (regexp_matches(value, '^[ \r]|[ \r]$')), 0), NULL)::BIGINT
        AS padded_count
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
