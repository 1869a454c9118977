-- uses: costed_products as silver_products, fact_sales_historic_cost, dim_products
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category,
        coalesce(sum(sales_amount) FILTER (line.margin IS NOT NULL), 0)::BIGINT AS costed_amount,
        coalesce(sum(line.margin), 0)::BIGINT AS margin,
        count(*) FILTER (line.margin < 0) AS lines_below_cost,
        count(*) - count(line.margin) AS uncosted_lines
    FROM fact_sales_historic_cost line
    LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(line.product_number, ' '))
    GROUP BY ALL
)
SELECT *, if(costed_amount > 0, margin / costed_amount, NULL) AS margin_rate FROM months
