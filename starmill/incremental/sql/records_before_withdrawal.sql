-- uses: merged_records
SELECT * FROM merged_records
