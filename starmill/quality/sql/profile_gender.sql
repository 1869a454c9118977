-- uses: silver_demographics
SELECT DISTINCT gen FROM silver_demographics
