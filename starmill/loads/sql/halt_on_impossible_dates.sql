-- uses: load_silver, sales_lines_raw_and_clean
WITH impossible AS (
    SELECT count(*) AS lines
    FROM sales_lines_raw_and_clean
    WHERE (sls_order_dt BETWEEN 10000000 AND 99999999 AND order_date IS NULL)
        OR (sls_ship_dt BETWEEN 10000000 AND 99999999 AND ship_date IS NULL)
        OR (sls_due_dt BETWEEN 10000000 AND 99999999 AND due_date IS NULL)
),
steps AS (SELECT *, (SELECT lines FROM impossible) AS lines FROM load_silver)
SELECT 1 AS attempt, step, table_name,
    CASE WHEN lines = 0 OR step < 3 THEN 'loaded' WHEN step = 3 THEN 'failed' ELSE 'skipped' END AS status,
    if(step = 3, lines, 0) AS impossible_lines, if(lines = 0 OR step < 3, rows_loaded, 0) AS rows_in_table
FROM steps
UNION ALL
SELECT 2, step, table_name, 'loaded', 0, rows_loaded - if(step = 3, lines, 0) FROM steps
