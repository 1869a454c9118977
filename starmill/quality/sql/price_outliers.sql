-- uses: silver_sales
WITH lines AS (
    SELECT sls_ord_num AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_number,
        sls_order_dt AS order_date, year(sls_order_dt) AS order_year, sls_price AS price
    FROM silver_sales
    WHERE sls_price > 0
),
medians AS (
    SELECT product_number, order_year, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM lines
    GROUP BY product_number, order_year
    HAVING count(*) >= 5
)
SELECT order_number, product_number, order_date, price, median_price
FROM lines JOIN medians USING (product_number, order_year)
WHERE price > 3 * median_price OR 3 * price < median_price
