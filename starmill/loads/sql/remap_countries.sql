-- uses: sales_with_products, silver_customers, silver_demographics, country_spellings
WITH further(spelling, country) AS (
    VALUES ('UK', 'United Kingdom'), ('DEUTSCHLAND', 'Germany'), ('FR', 'France'), ('NORWAY', 'Norway'),
        ('PORTUGAL', 'Portugal'), ('ÖSTERREICH', 'Austria'), ('日本', 'Japan')
),
places AS (
    SELECT replace(cid, '-', '') AS cid, coalesce(usual.country, 'n/a') AS before,
        coalesce(further.country, usual.country, 'n/a') AS after
    FROM (SELECT cid, upper(trim(replace(cntry, chr(13), ''), ' ')) AS spelling FROM erp_loc_a101)
    LEFT JOIN country_spellings usual USING (spelling)
    LEFT JOIN further USING (spelling)
),
people AS (
    SELECT cst_id, before, after
    FROM silver_customers
    LEFT JOIN silver_demographics person ON upper(rtrim(person.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN places ON upper(rtrim(places.cid, ' ')) = upper(rtrim(cst_key, ' '))
),
states AS (
    SELECT cst_id, sls_sales, unnest([before, after]) AS country, unnest([true, false]) AS is_before
    FROM people FULL JOIN sales_with_products ON cst_id = sls_cust_id
)
SELECT country,
    count(DISTINCT cst_id) FILTER (is_before) AS customers_before,
    count(DISTINCT cst_id) FILTER (NOT is_before) AS customers_after,
    coalesce(sum(sls_sales) FILTER (is_before), 0)::BIGINT AS sales_before,
    coalesce(sum(sls_sales) FILTER (NOT is_before), 0)::BIGINT AS sales_after
FROM states
GROUP BY ALL
