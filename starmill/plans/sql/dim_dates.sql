-- uses: silver_sales
WITH years AS (SELECT DISTINCT year(unnest([sls_order_dt, sls_ship_dt, sls_due_dt])) AS y FROM silver_sales),
days AS (SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
    month(d)::INT AS month, isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
    isodow(d) > 5 AS is_weekend
FROM days
