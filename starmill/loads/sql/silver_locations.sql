-- uses: country_spellings
SELECT replace(cid, '-', '') AS cid, coalesce(country, 'n/a') AS cntry
FROM erp_loc_a101 LEFT JOIN country_spellings ON spelling = upper(trim(replace(cntry, chr(13), ''), ' '))
