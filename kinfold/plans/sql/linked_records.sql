-- uses: link_chain
-- One row per record in each linked row.
UNPIVOT (SELECT acme_id, rapid_id, crm_id, name, email_address, phone_number FROM link_chain)
ON acme_id AS acme, rapid_id AS rapid, crm_id AS crm INTO NAME feed VALUE record_id
