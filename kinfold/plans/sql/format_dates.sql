-- uses: fold_dates
SELECT acme_id, rapid_id, crm_id, strftime(COLUMNS('_at$'), '%m/%d/%y') FROM fold_dates
