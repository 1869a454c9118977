-- uses: silver_locations
SELECT DISTINCT cntry FROM silver_locations
