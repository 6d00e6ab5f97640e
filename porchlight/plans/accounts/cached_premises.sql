-- Each identified premise's first cached row, with its city key.
SELECT *, upper(rtrim(city, ' ')) AS city_key FROM dedupe_accounts WHERE premise_id IS NOT NULL
