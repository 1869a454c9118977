WITH measured AS (
    SELECT * EXCLUDE (delivered_at),
        list_filter(
            [
                {'name': 'cst_key', 'size': length(cst_key)},
                {'name': 'cst_firstname', 'size': length(cst_firstname)},
                {'name': 'cst_lastname', 'size': length(cst_lastname)},
                {'name': 'cst_marital_status', 'size': length(cst_marital_status)},
                {'name': 'cst_gndr', 'size': length(cst_gndr)}
            ],
            lambda field: field.size > 50
        )[1] AS bad
    FROM crm_cust_delta
)
SELECT * EXCLUDE (bad), if(bad IS NULL, 'accepted', 'refused') AS status,
    bad.name AS bad_column, bad.size::INT AS bad_length
FROM measured
