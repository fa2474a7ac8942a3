-- uses: stage_acme_feed
WITH claims AS (
    UNPIVOT (SELECT company_name, country, company_industry,
                    CAST(nullif(COLUMNS('employees|revenue'), -1) AS VARCHAR)
             FROM stage_acme_feed WHERE company_name IS NOT NULL)
    ON COLUMNS(* EXCLUDE (company_name)) INTO NAME attribute VALUE value
)
SELECT company_name, attribute, CAST(sum(n) AS BIGINT) AS known_rows, count(*) AS value_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_rows
FROM (SELECT *, count(*) AS n FROM claims GROUP BY ALL)
GROUP BY company_name, attribute HAVING value_count >= 2
