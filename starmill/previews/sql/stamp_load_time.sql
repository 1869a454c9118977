-- uses: silver_locations
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date FROM silver_locations
