-- uses: staff_names
-- Vowels become the separator 0, and h and w vanish unless they come first.
WITH coded AS (
    SELECT *, translate(word[1] || translate(word[2:], 'hw', ''),
                        'abcdefghijklmnopqrstuvwxyz', '01230120022455012623010202') AS digits
    FROM (SELECT *, unnest(string_split(name_key, ' ')) AS word FROM staff_names
          WHERE regexp_full_match(name_key, '[a-z ]+'))
), sounds AS (
    SELECT domain_key, name_key, records,
           left(concat(upper(word[1]), array_to_string(
               [digits[i] FOR i IN generate_series(2, length(digits))
                IF digits[i] NOT IN ('0', digits[i - 1])], ''), '000'), 4) AS code
    FROM coded
)
SELECT domain_key, sound_key, count(*) AS spellings, CAST(sum(records) AS BIGINT) AS records,
       first(name_key ORDER BY records DESC, name_key) AS top_name
FROM (SELECT domain_key, name_key, records, string_agg(code, ' ' ORDER BY code) AS sound_key
      FROM sounds GROUP BY ALL)
GROUP BY domain_key, sound_key HAVING spellings >= 2
