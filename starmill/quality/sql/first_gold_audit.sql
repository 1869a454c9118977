-- uses: quality_suite_gold
SELECT * FROM quality_suite_gold
