-- uses: staff_names
-- A name key holds no asterisk, so one can stand for a replaced character.
WITH edits AS (
    SELECT *, name_key[:i - 1] || name_key[i + 1:] AS deleted,
              name_key[:i - 1] || '*' || name_key[i + 1:] AS replaced,
              name_key[:i - 1] || name_key[i + 1] || name_key[i] || name_key[i + 2:] AS swapped
    FROM (SELECT *, unnest(generate_series(1, length(name_key))) AS i FROM staff_names)
), neighbours AS (
    SELECT domain_key, a.name_key AS x, b.name_key AS y
    FROM edits AS a JOIN edits AS b USING (domain_key, replaced)
    UNION ALL SELECT domain_key, name_key, unnest([deleted, swapped]) FROM edits
)
SELECT DISTINCT n.domain_key, a.name_key AS name_a, b.name_key AS name_b,
       a.records AS records_a, b.records AS records_b
FROM neighbours AS n
JOIN staff_names AS a ON a.domain_key = n.domain_key AND a.name_key = least(x, y)
JOIN staff_names AS b ON b.domain_key = n.domain_key AND b.name_key = greatest(x, y)
WHERE x <> y
