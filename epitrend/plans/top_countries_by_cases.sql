-- The twenty countries with the most cases on each country's own latest reporting day.
WITH loc AS (
  SELECT CountryOrRegion, ObservationDate AS d, max(Confirmed) AS c
  FROM observations GROUP BY CountryOrRegion, ProvinceOrState, ObservationDate),
per_day AS (SELECT CountryOrRegion, d, CAST(sum(c) AS BIGINT) AS cases FROM loc GROUP BY CountryOrRegion, d),
latest AS (
  SELECT CountryOrRegion, max(d) AS d FROM per_day GROUP BY CountryOrRegion),
countries AS (SELECT DISTINCT CountryOrRegion FROM per_day)
SELECT k.CountryOrRegion, p.cases AS Cases
FROM countries k
LEFT JOIN latest l ON l.CountryOrRegion IS NOT DISTINCT FROM k.CountryOrRegion
LEFT JOIN per_day p ON p.CountryOrRegion IS NOT DISTINCT FROM k.CountryOrRegion AND p.d = l.d
ORDER BY Cases DESC NULLS LAST, k.CountryOrRegion ASC NULLS FIRST
LIMIT 20
