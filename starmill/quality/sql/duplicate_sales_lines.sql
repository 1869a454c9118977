-- uses: sales_lines_raw_and_clean
SELECT COLUMNS('^sls_'), count(*) AS copies, (count(*) - 1) * max(amount) AS excess_amount
FROM sales_lines_raw_and_clean
GROUP BY ALL
HAVING copies > 1
