-- uses: costed_products
WITH costs AS (
    SELECT upper(rtrim(prd_key, ' ')) AS product_number, prd_start_dt AS changed_on,
        first(prd_cost ORDER BY prd_id DESC NULLS LAST, prd_cost DESC) AS cost
    FROM costed_products
    WHERE prd_key IS NOT NULL AND prd_start_dt <= coalesce(prd_end_dt, prd_start_dt)
    GROUP BY ALL
    HAVING cost IS NOT NULL
)
SELECT product_number, later.changed_on, earlier.cost AS old_cost, later.cost AS new_cost,
    if(earlier.cost > 0, (later.cost::BIGINT - earlier.cost) / earlier.cost, NULL) AS change
FROM costs later
ASOF JOIN (SELECT product_number AS number, changed_on, cost FROM costs) earlier
    ON product_number = number AND later.changed_on > earlier.changed_on
WHERE earlier.cost <> later.cost
