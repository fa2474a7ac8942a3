-- uses: written = write_csv(raw_records: csv_records)
SELECT CAST(cells[1] AS BIGINT) AS contact_id,
       array_to_string([CASE WHEN regexp_matches(cell, '[",\r\n]')
                             THEN '"' || replace(cell, '"', '""') || '"' ELSE cell END
                        FOR cell IN cells], ',') AS line_text
FROM (SELECT [*COLUMNS(*)] AS cells FROM written)
