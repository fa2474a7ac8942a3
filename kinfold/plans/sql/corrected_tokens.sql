-- uses: missing_tokens
SELECT list_filter(tokens, lambda token: token <> 'NA') AS tokens FROM missing_tokens
