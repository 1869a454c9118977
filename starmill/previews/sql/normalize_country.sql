-- uses: country_spellings
SELECT cntry, coalesce(country, 'n/a') AS cleaned
FROM erp_loc_a101 LEFT JOIN country_spellings ON spelling = upper(trim(replace(cntry, chr(13), ''), ' '))
