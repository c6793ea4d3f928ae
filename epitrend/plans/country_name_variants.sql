-- Country spellings that share a key after NFC, trimming and lower-casing.
WITH s AS (
  SELECT CountryOrRegion AS Spelling, count(*) AS Rows FROM observations
  WHERE CountryOrRegion IS NOT NULL GROUP BY 1),
k AS (
  SELECT lower(regexp_replace(nfc_normalize(Spelling), '^\s+|\s+$', '', 'g')) AS NameKey, Spelling, Rows FROM s)
SELECT NameKey, Spelling, Rows FROM k
WHERE NameKey IN (SELECT NameKey FROM k GROUP BY NameKey HAVING count(*) >= 2)
