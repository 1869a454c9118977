-- uses: silver_customers, silver_demographics, silver_locations
WITH people AS (
    SELECT upper(rtrim(cid, ' ')) AS number,
        list_distinct(list(bdate)) AS birthdates, list_distinct(list(nullif(gen, 'n/a'))) AS genders
    FROM silver_demographics
    GROUP BY number
),
places AS (
    SELECT upper(rtrim(cid, ' ')) AS number, list_distinct(list(nullif(cntry, 'n/a'))) AS countries
    FROM silver_locations
    GROUP BY number
)
SELECT row_number() OVER (ORDER BY cst_id) AS customer_key, cst_id AS customer_id, cst_key AS customer_number,
    cst_firstname AS first_name, cst_lastname AS last_name,
    CASE WHEN len(countries) = 1 THEN countries[1] WHEN places.number IS NOT NULL THEN 'n/a' END AS country,
    cst_marital_status AS marital_status,
    coalesce(nullif(cst_gndr, 'n/a'), if(len(genders) = 1, genders[1], 'n/a')) AS gender,
    if(len(birthdates) = 1, birthdates[1], NULL) AS birthdate, cst_create_date AS create_date,
    greatest(0, len(countries), len(genders), len(birthdates)) > 1 AS erp_conflict
FROM silver_customers
LEFT JOIN people ON people.number = upper(rtrim(cst_key, ' '))
LEFT JOIN places ON places.number = upper(rtrim(cst_key, ' '))
