WITH latest AS (
    SELECT * EXCLUDE (delivered_at)
    FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY prd_id
        ORDER BY delivered_at DESC, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
            prd_line NULLS FIRST, prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST
    )
)
SELECT * FROM crm_prd_info ANTI JOIN latest USING (prd_id)
UNION ALL
SELECT * FROM latest
