-- uses: sales_flat_table
WITH aged AS (
    SELECT *,
        year(order_date) - year(birthdate) - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INT AS years
    FROM sales_flat_table
    WHERE customer_key IS NOT NULL
)
SELECT
    CASE
        WHEN years IS NULL OR years < 0 THEN 'n/a'
        WHEN years < 30 THEN 'under 30'
        WHEN years < 45 THEN '30-44'
        WHEN years < 60 THEN '45-59'
        ELSE '60+'
    END AS age_band,
    gender, marital_status, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM aged
GROUP BY ALL
