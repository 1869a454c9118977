-- uses: enrich_demographics
SELECT cst_id, cst_gndr, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender FROM enrich_demographics
