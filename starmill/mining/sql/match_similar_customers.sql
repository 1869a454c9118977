-- uses: enrich_demographics
WITH people AS (
    SELECT cst_id, bdate, lower(cst_firstname) AS first_name, lower(cst_lastname) AS last_name
    FROM enrich_demographics
    WHERE bdate >= DATE '1924-01-01' AND cst_firstname <> '' AND cst_lastname <> ''
),
pairs AS (
    SELECT a.cst_id AS customer_a, b.cst_id AS customer_b, a.last_name AS one, b.last_name AS other,
        array_to_string(list_distinct(string_split(a.last_name || b.last_name, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS single_bytes
    FROM people a JOIN people b ON a.bdate = b.bdate AND a.first_name = b.first_name AND a.cst_id < b.cst_id
)
-- DuckDB counts edits in bytes, so each letter of the two names is first replaced by a one-byte stand-in.
SELECT DISTINCT customer_a, customer_b,
    levenshtein(translate(one, letters, single_bytes), translate(other, letters, single_bytes))::INT AS edit_distance
FROM pairs
WHERE edit_distance <= 2
