-- Location peaks sorted by country, then province.
SELECT CountryOrRegion, ProvinceOrState, max(Confirmed) AS Confirmed, max(Deaths) AS Deaths, max(Recovered) AS Recovered
FROM observations GROUP BY CountryOrRegion, ProvinceOrState
ORDER BY CountryOrRegion NULLS FIRST, ProvinceOrState NULLS FIRST
