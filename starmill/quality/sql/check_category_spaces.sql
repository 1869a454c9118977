-- uses: silver_categories
SELECT *
FROM silver_categories
WHERE regexp_matches(cat, '^ +[^ ]') OR regexp_matches(sub_cat, '^ +[^ ]') OR regexp_matches(maintenance, '^ +[^ ]')
