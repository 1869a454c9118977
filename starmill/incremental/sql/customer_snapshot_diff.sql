-- uses: silver_customers, merge_customers
WITH fields AS (
    SELECT cst_id,
        unnest(['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'])
            AS column_name,
        if(outcome = 'inserted', 'added', 'changed') AS change_kind,
        unnest([
            b.cst_key, b.cst_firstname, b.cst_lastname, b.cst_marital_status, b.cst_gndr, b.cst_create_date::VARCHAR
        ]) AS old_value,
        unnest([
            a.cst_key, a.cst_firstname, a.cst_lastname, a.cst_marital_status, a.cst_gndr, a.cst_create_date::VARCHAR
        ]) AS new_value
    FROM merge_customers a LEFT JOIN silver_customers b USING (cst_id)
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
