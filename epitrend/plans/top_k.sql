-- The ten locations with the largest peak Confirmed.
SELECT CountryOrRegion, ProvinceOrState, max(Confirmed) AS Confirmed, max(Deaths) AS Deaths, max(Recovered) AS Recovered
FROM observations GROUP BY CountryOrRegion, ProvinceOrState
ORDER BY Confirmed DESC NULLS LAST, CountryOrRegion NULLS FIRST, ProvinceOrState NULLS FIRST
LIMIT 10
