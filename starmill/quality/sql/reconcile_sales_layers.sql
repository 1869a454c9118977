-- uses: fact_sales
WITH lines AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
        coalesce(sum(sls_sales), 0)::BIGINT AS raw_amount, coalesce(sum(amount), 0)::BIGINT AS clean_amount
    FROM sales_lines_raw_and_clean
    GROUP BY ALL
),
facts AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS fact_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS fact_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (fact_month), clean_amount - raw_amount AS repair_effect, fact_amount - clean_amount AS join_effect
FROM lines JOIN facts ON order_month IS NOT DISTINCT FROM fact_month
