-- Versions count if they were observed before this day.
SELECT DATE 'infinity' AS day
