-- The topics of every intent text that is a strict JSON array of strings. DuckDB's own check
-- allows a trailing comma.
WITH arrays AS (
    SELECT DISTINCT intent_signals, try_cast(intent_signals AS JSON) AS parsed FROM rapid_feed
    WHERE NOT regexp_matches(intent_signals, ',\s*\]\s*$')
)
SELECT DISTINCT intent_signals, unnest(json_extract_string(parsed, '$[*]')) AS topic FROM arrays
WHERE json_type(parsed) = 'ARRAY' AND list_distinct(json_type(parsed, '$[*]')) = ['VARCHAR']
