-- Sum over exact locations of each location's highest Recovered.
SELECT CAST(sum(m) AS BIGINT) AS TotalRecovered
FROM (SELECT max(Recovered) AS m FROM observations GROUP BY CountryOrRegion, ProvinceOrState)
