-- uses: export_feed_counts
WITH outcomes AS (
    SELECT *,
        min(CASE WHEN has_no_file OR most_bad_lines > 5 THEN step ELSE 7 END) OVER () AS first_failure,
        min(CASE WHEN has_no_file OR most_bad_lines > 10 THEN step ELSE 7 END) OVER () AS second_failure
    FROM export_feed_counts
),
attempts AS (
    SELECT 1 AS attempt, 1 AS first_step, first_failure AS failing_step, * FROM outcomes
    UNION ALL
    SELECT 2, first_failure, second_failure, * FROM outcomes
)
SELECT attempt, step, table_name,
    CASE
        WHEN step < first_step THEN 'kept'
        WHEN step < failing_step THEN 'loaded'
        WHEN step = failing_step THEN 'failed'
        ELSE 'skipped'
    END AS status,
    CASE WHEN step < failing_step THEN good_lines ELSE 0 END AS rows_in_table
FROM attempts
