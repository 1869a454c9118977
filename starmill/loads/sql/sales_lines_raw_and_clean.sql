WITH priced AS (SELECT *, sls_quantity * abs(sls_price::BIGINT) AS expected FROM crm_sales_details)
SELECT * EXCLUDE (expected),
    try_strptime(regexp_extract(sls_order_dt::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS order_date,
    try_strptime(regexp_extract(sls_ship_dt::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS ship_date,
    try_strptime(regexp_extract(sls_due_dt::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS due_date,
    if(sls_sales > 0 AND (sls_sales = expected OR expected IS NULL), sls_sales, expected) AS amount,
    if(sls_price > 0, sls_price, sls_price::BIGINT // nullif(sls_quantity, 0)) AS price
FROM priced
