-- uses: staged_records
-- Every link between two records, in both directions, with the lowest rule that makes it.
WITH r AS (SELECT {feed: feed, id: record_id} AS node, * FROM staged_records)
SELECT a, b, min(rule) AS rule
FROM (
    SELECT x.node AS a, y.node AS b, 1 AS rule FROM r AS x JOIN r AS y USING (email_address)
    WHERE (x.name = y.name OR 'N/A' IN (x.name, y.name))
      AND (x.company_name = y.company_name OR x.company_domain = y.company_domain)
    UNION ALL
    SELECT x.node, y.node, 2 FROM r AS x JOIN r AS y USING (name, phone_number)
    WHERE 'N/A' NOT IN (name, phone_number)
    UNION ALL
    SELECT x.node, y.node, 3 FROM r AS x JOIN r AS y USING (name, ip_address) WHERE name <> 'N/A'
)
WHERE a <> b GROUP BY a, b
