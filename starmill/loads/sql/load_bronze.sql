-- uses: export_feed_counts
WITH outcomes AS (
    SELECT *, min(CASE WHEN has_no_file OR most_bad_lines > 10 THEN step ELSE 7 END) OVER () AS failing_step
    FROM export_feed_counts
)
SELECT step, table_name,
    CASE WHEN step < failing_step THEN 'loaded' WHEN step = failing_step THEN 'failed' ELSE 'skipped' END AS status,
    CASE WHEN step < failing_step THEN good_lines ELSE 0 END AS rows_loaded,
    CASE WHEN step <= failing_step THEN bad_lines END AS rows_rejected
FROM outcomes
