-- uses: stage_crm_feed, stage_acme_feed
WITH complete AS (
    SELECT * FROM stage_acme_feed
    WHERE country IS NOT NULL AND company_industry IS NOT NULL
      AND company_employees <> -1 AND company_revenue <> -1
), offers AS (
    SELECT c.record_id AS crm_id, 'name' AS matched_on, d.*
    FROM stage_crm_feed AS c JOIN complete AS d ON c.company_name = d.company_name
    UNION ALL
    SELECT c.record_id, 'domain', d.*
    FROM stage_crm_feed AS c JOIN complete AS d ON c.company_domain = d.company_domain
)
SELECT c.record_id, c.company_name, c.company_domain, matched_on, o.record_id AS donor_id,
       country, company_industry, company_employees, company_revenue
FROM stage_crm_feed AS c LEFT JOIN offers AS o ON crm_id = c.record_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.record_id
    ORDER BY matched_on DESC, o.updated_at DESC NULLS LAST, o.record_id DESC)
