-- uses: standardize_contacts, staged_records
WITH RECURSIVE records AS (FROM standardize_contacts JOIN staged_records USING (feed, record_id)),
patterns AS (
    SELECT [(r.name_key = c.name_key) IS TRUE, (r.email_key = c.email_key) IS TRUE,
            (r.phone_key = c.phone_key) IS TRUE, (r.title = c.title) IS TRUE] AS pattern,
           count(*) AS n
    FROM records AS r JOIN records AS c USING (domain_key)
    WHERE r.feed = 'rapid' AND c.feed = 'crm' GROUP BY pattern
), cells AS (
    SELECT *, unnest(['name_key', 'email_key', 'phone_key', 'title']) AS field,
           CAST(unnest(pattern) AS INTEGER) AS agrees
    FROM patterns
), fitted (iteration, field, match_share, m, u) AS (
    SELECT DISTINCT 0, field, 1e-2, 9e-1, 1e-2 FROM cells
    UNION ALL
    SELECT iteration + 1, field,
           least(greatest(sum(n * yes) / sum(n), 1e-9), 1 - 1e-9),
           least(greatest(sum(n * yes * agrees) / sum(n * yes), 1e-9), 1 - 1e-9),
           least(greatest(sum(n * no * agrees) / sum(n * no), 1e-9), 1 - 1e-9)
    FROM (
        SELECT iteration, pattern,
               max(match_share) * product(if(agrees = 1, m, 1 - m)) AS a,
               (1 - max(match_share)) * product(if(agrees = 1, u, 1 - u)) AS b,
               a / (a + b) AS yes, b / (a + b) AS no
        FROM fitted JOIN cells USING (field) WHERE iteration < 20 GROUP BY iteration, pattern
    ) JOIN cells USING (pattern)
    GROUP BY iteration, field
)
SELECT field, CAST(sum(n) AS BIGINT) AS pairs, CAST(sum(n * agrees) AS BIGINT) AS agreeing_pairs,
       match_share, m, u, log2(m / u) AS weight
FROM fitted JOIN cells USING (field) WHERE iteration = 20 GROUP BY ALL
