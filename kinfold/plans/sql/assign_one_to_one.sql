-- uses: match_pairs, stage_acme_feed, stage_crm_feed
-- Walks each email's candidates in rank order, carrying the ones chosen so far.
WITH RECURSIVE scored AS (
    SELECT p.email_address, left_id AS acme_id, right_id AS crm_id,
           CAST(len([same FOR same IN [
               name_match = 'equal', nullif(a.phone_number, 'N/A') = c.phone_number,
               a.title = c.title, company_match <> 'domain', company_match <> 'name'] IF same])
           AS INTEGER) AS score
    FROM match_pairs AS p
    JOIN stage_acme_feed AS a ON left_feed = 'acme' AND a.record_id = left_id
    JOIN stage_crm_feed AS c ON right_feed = 'crm' AND c.record_id = right_id
), ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY email_address ORDER BY score DESC, acme_id, crm_id)
        AS rank
    FROM scored
), walk (email_address, rank, chosen, used_acme, used_crm) AS (
    SELECT email_address, rank, TRUE, [acme_id], [crm_id] FROM ranked WHERE rank = 1
    UNION ALL
    SELECT r.email_address, r.rank, acme_id NOT IN used_acme AND crm_id NOT IN used_crm AS is_free,
           if(is_free, used_acme || [acme_id], used_acme),
           if(is_free, used_crm || [crm_id], used_crm)
    FROM walk JOIN ranked AS r ON r.email_address = walk.email_address AND r.rank = walk.rank + 1
)
SELECT acme_id, crm_id, score FROM walk JOIN ranked USING (email_address, rank) WHERE chosen
