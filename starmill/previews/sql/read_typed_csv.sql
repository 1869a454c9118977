-- uses: bronze_sales
SELECT * FROM bronze_sales
