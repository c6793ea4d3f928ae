-- Location peak Confirmed widened to a big integer.
SELECT CountryOrRegion, ProvinceOrState, CAST(max(Confirmed) AS BIGINT) AS MaxConfirmed
FROM observations GROUP BY CountryOrRegion, ProvinceOrState
