-- apart: records_before_withdrawal
-- uses: remaining_customer_deliveries as crm_cust_delta, remaining_product_deliveries as crm_prd_delta
-- uses: remaining_sales_deliveries as crm_sales_delta, merged_records
SELECT before.table_name, before.record_key, len(before.contents) AS rows_before,
    coalesce(len(after.contents), 0) AS rows_after, if(after.contents IS NULL, 'removed', 'reverted') AS outcome
FROM records_before_withdrawal before
LEFT JOIN merged_records after
    ON before.table_name = after.table_name AND before.record_key IS NOT DISTINCT FROM after.record_key
WHERE before.contents IS DISTINCT FROM after.contents
