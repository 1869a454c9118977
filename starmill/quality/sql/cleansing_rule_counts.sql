-- uses: silver_customers, close_validity_intervals, sales_lines_raw_and_clean as lines
-- uses: strip_key_prefix, null_future_dates, strip_key_separator
SELECT 'customer_null_id' AS rule_name, count(*) AS rows_read, count(*) - count(cst_id) AS rows_affected
FROM crm_cust_info
UNION ALL
SELECT 'customer_superseded', count(*), count(cst_id) - (SELECT count(*) FROM silver_customers) FROM crm_cust_info
UNION ALL SELECT 'cost_defaulted', count(*), count(*) - count(prd_cost) FROM crm_prd_info
UNION ALL
SELECT 'end_date_changed', count(*), count(*) FILTER (prd_end_dt::DATE IS DISTINCT FROM rebuilt_end)
FROM close_validity_intervals
UNION ALL SELECT 'order_date_cleared', count(*), count(sls_order_dt) - count(order_date) FROM lines
UNION ALL SELECT 'ship_date_cleared', count(*), count(sls_ship_dt) - count(ship_date) FROM lines
UNION ALL SELECT 'due_date_cleared', count(*), count(sls_due_dt) - count(due_date) FROM lines
UNION ALL SELECT 'amount_changed', count(*), count(*) FILTER (sls_sales IS DISTINCT FROM amount) FROM lines
UNION ALL SELECT 'price_changed', count(*), count(*) FILTER (sls_price IS DISTINCT FROM price) FROM lines
UNION ALL SELECT 'demographic_id_changed', count(*), count(*) FILTER (cid <> cleaned) FROM strip_key_prefix
UNION ALL SELECT 'birthdate_cleared', count(*), count(bdate) - count(cleaned) FROM null_future_dates
UNION ALL SELECT 'location_id_changed', count(*), count(*) FILTER (cid <> cleaned) FROM strip_key_separator
