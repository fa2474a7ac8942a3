-- Each feed's cells in file order.
SELECT feed,
       ['name', 'email_address', 'phone_number', 'title', 'company_name', 'company_domain',
        'created_at', 'updated_at'] || own AS names
FROM (VALUES ('crm', ['favorite_color']),
             ('acme', ['country', 'company_industry', 'company_employees', 'company_revenue']),
             ('rapid', ['ip_address', 'intent_signals', 'do_not_call'])) AS feeds (feed, own)
