-- The location with the highest peak Confirmed, labelled by its country.
SELECT CountryOrRegion, CAST(max(Confirmed) AS BIGINT) AS MaxConfirmed
FROM observations GROUP BY CountryOrRegion, ProvinceOrState
ORDER BY MaxConfirmed DESC NULLS LAST, CountryOrRegion ASC NULLS FIRST, ProvinceOrState ASC NULLS FIRST
LIMIT 1
