-- uses: silver_locations
SELECT cid, count(*) AS duplicate_count FROM silver_locations GROUP BY ALL HAVING duplicate_count > 1
