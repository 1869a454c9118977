WITH declared(feed, types) AS (
    VALUES
        ('crm_cust_info', ['BIGINT', 'TEXT', 'TEXT', 'TEXT', 'TEXT', 'TEXT', 'DATE']),
        ('crm_prd_info', ['BIGINT', 'TEXT', 'TEXT', 'INT', 'TEXT', 'TIMESTAMP', 'TIMESTAMP']),
        ('crm_sales_details', ['TEXT', 'TEXT', 'BIGINT', 'INT', 'INT', 'INT', 'INT', 'INT', 'INT']),
        ('erp_loc_a101', ['TEXT', 'TEXT']),
        ('erp_cust_az12', ['TEXT', 'DATE', 'TEXT']),
        ('erp_px_cat_g1v2', ['TEXT', 'TEXT', 'TEXT', 'TEXT'])
),
after_header AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM export_lines JOIN declared USING (feed)
    QUALIFY line_no > min(line_no) OVER (PARTITION BY feed, file_name)
),
cells AS (
    SELECT feed, file_name, line_no, unnest(fields) AS cell, unnest(types) AS kind FROM after_header
),
faults AS (
    SELECT feed, file_name, line_no,
        bool_or(cell <> '' AND NOT CASE kind
            WHEN 'INT' THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
            WHEN 'BIGINT' THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN 'DATE' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                AND cell >= '0001' AND try_cast(cell AS DATE) IS NOT NULL
            WHEN 'TIMESTAMP' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND cell >= '0001' AND try_cast(cell AS TIMESTAMP) IS NOT NULL
            ELSE true
        END) AS unreadable,
        bool_or(kind = 'TEXT' AND length(cell) > 50) AS overlong
    FROM cells
    GROUP BY ALL
)
SELECT feed, file_name, line_text, list_transform(fields, lambda cell: nullif(cell, '')) AS fields,
    CASE
        WHEN len(fields) <> len(types) THEN 'field_count'
        WHEN unreadable THEN 'bad_value'
        WHEN overlong THEN 'too_long'
    END AS reason
FROM after_header JOIN faults USING (feed, file_name, line_no)
WHERE trim(line_text, ' ') <> ''
