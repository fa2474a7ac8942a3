-- uses: merge_survivors
SELECT row_number() OVER (ORDER BY name, phone_number) - 1 AS contact_id, * FROM merge_survivors
