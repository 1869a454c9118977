-- uses: check_customer_number_spaces, check_product_id, check_product_name_spaces, check_product_cost
-- uses: check_product_date_order, check_raw_due_date, check_sales_date_order, check_sales_arithmetic
-- uses: check_birthdate_range, check_category_spaces, profile_marital_status, profile_product_line
-- uses: profile_gender, profile_country, profile_maintenance
WITH graded(check_name, finding_count) AS (
    SELECT 'customer_id', count(*) FROM (SELECT 1 FROM silver_customers GROUP BY cst_id HAVING count(cst_id) <> 1)
    UNION ALL SELECT 'customer_number_spaces', count(*) FROM check_customer_number_spaces
    UNION ALL SELECT 'product_id', count(*) FROM check_product_id
    UNION ALL SELECT 'product_name_spaces', count(*) FROM check_product_name_spaces
    UNION ALL SELECT 'product_cost', count(*) FROM check_product_cost
    UNION ALL SELECT 'product_date_order', count(*) FROM check_product_date_order
    UNION ALL SELECT 'raw_due_date', count(*) FROM check_raw_due_date
    UNION ALL SELECT 'sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'sales_arithmetic', count(*) FROM check_sales_arithmetic
    UNION ALL SELECT 'birthdate_range', count(*) FROM check_birthdate_range
    UNION ALL SELECT 'category_spaces', count(*) FROM check_category_spaces
)
SELECT *, if(finding_count = 0, 'pass', 'fail') AS status FROM graded
UNION ALL SELECT 'marital_status', count(*), 'info' FROM profile_marital_status
UNION ALL SELECT 'product_line', count(*), 'info' FROM profile_product_line
UNION ALL SELECT 'gender', count(*), 'info' FROM profile_gender
UNION ALL SELECT 'country', count(*), 'info' FROM profile_country
UNION ALL SELECT 'maintenance', count(*), 'info' FROM profile_maintenance
