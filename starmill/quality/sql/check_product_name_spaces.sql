-- uses: silver_products
SELECT prd_nm FROM silver_products WHERE regexp_matches(prd_nm, '^ +[^ ]')
