-- The five countries with the largest sum of location peak deaths.
WITH loc AS (SELECT CountryOrRegion, max(Deaths) AS m FROM observations GROUP BY CountryOrRegion, ProvinceOrState)
SELECT CountryOrRegion, CAST(sum(m) AS BIGINT) AS MaxDeaths
FROM loc GROUP BY CountryOrRegion
ORDER BY MaxDeaths DESC NULLS LAST, CountryOrRegion ASC NULLS FIRST
LIMIT 5
