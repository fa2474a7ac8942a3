-- uses: staged_records
-- One row per non-null staged value of the fields on which matching records may disagree.
UNPIVOT (SELECT feed, record_id, email_address, updated_at,
                name, phone_number, title, company_name, company_domain FROM staged_records)
ON name, phone_number, title, company_name, company_domain INTO NAME field VALUE value
