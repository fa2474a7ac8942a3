-- uses: standardize_contacts
WITH RECURSIVE partners AS (
    SELECT *, count(*) OVER (PARTITION BY company_key) <= 10
              AND count(*) OVER (PARTITION BY domain_key) <= 10 AS connects
    FROM (SELECT DISTINCT company_key, domain_key FROM standardize_contacts
          WHERE company_key IS NOT NULL AND domain_key IS NOT NULL)
), companies AS (
    SELECT company_key, count(*) AS records, count(DISTINCT domain_key) > 10 AS is_hub
    FROM standardize_contacts WHERE company_key IS NOT NULL GROUP BY company_key
), reach (company_key, other) AS (
    SELECT company_key, company_key FROM companies
    UNION
    SELECT reach.company_key, b.company_key
    FROM reach JOIN partners AS a ON a.company_key = other JOIN partners AS b USING (domain_key)
    WHERE a.connects AND b.connects
)
SELECT company_key, min(other) AS account_key, count(*) AS account_names, records, is_hub
FROM companies JOIN reach USING (company_key) GROUP BY ALL
