-- uses: tidied_customer_records
WITH daily AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM tidied_customer_records
    QUALIFY staleness = min(staleness) OVER (PARTITION BY cst_id, cst_create_date)
),
changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lead(state) OVER (PARTITION BY cst_id ORDER BY staleness)
)
SELECT cst_id AS customer_id, (count(*) OVER history)::INT AS version, cst_key AS customer_number,
    cst_firstname AS first_name, cst_lastname AS last_name, cst_marital_status AS marital_status, cst_gndr AS gender,
    cst_create_date AS valid_from, lead(cst_create_date) OVER history - 1 AS valid_to
FROM changes
WINDOW history AS (PARTITION BY cst_id ORDER BY staleness DESC)
