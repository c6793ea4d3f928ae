-- Sum over exact locations of each location's highest Deaths.
SELECT CAST(sum(m) AS BIGINT) AS TotalConfirmedDeaths
FROM (SELECT max(Deaths) AS m FROM observations GROUP BY CountryOrRegion, ProvinceOrState)
