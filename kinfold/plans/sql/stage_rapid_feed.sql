-- uses: staged_records
SELECT record_id, name, email_address, phone_number, title, company_name, company_domain,
       created_at, updated_at, ip_address, intent_signals, do_not_call
FROM staged_records WHERE feed = 'rapid'
