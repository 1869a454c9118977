-- uses: decode_marital_status, decode_gender_code, decode_product_line, normalize_gender, normalize_country
WITH decoded(column_name, raw_value, cleaned) AS (
    SELECT 'cst_marital_status', * FROM decode_marital_status
    UNION ALL SELECT 'cst_gndr', * FROM decode_gender_code
    UNION ALL SELECT 'prd_line', * FROM decode_product_line
    UNION ALL SELECT 'gen', * FROM normalize_gender
    UNION ALL SELECT 'cntry', * FROM normalize_country
)
SELECT column_name, raw_value, count(*) AS row_count FROM decoded WHERE cleaned = 'n/a' GROUP BY ALL
