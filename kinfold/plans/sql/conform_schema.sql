-- uses: raw_records
SELECT * REPLACE (
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d') AND created_at >= '0001'
         THEN try_cast(created_at AS DATE) END AS created_at,
    CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d') AND updated_at >= '0001'
         THEN try_cast(updated_at AS DATE) END AS updated_at,
    CASE WHEN regexp_full_match(company_employees, '-?\d+')
         THEN try_cast(company_employees AS INTEGER) END AS company_employees,
    CASE WHEN regexp_full_match(company_revenue, '-?\d+')
         THEN try_cast(company_revenue AS BIGINT) END AS company_revenue)
FROM raw_records
