-- uses: staged_records
SELECT record_id, name, email_address, phone_number, title, company_name, company_domain,
       created_at, updated_at, favorite_color
FROM staged_records WHERE feed = 'crm'
