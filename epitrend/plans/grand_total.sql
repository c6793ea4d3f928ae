-- Location peaks of Confirmed summed over the world.
SELECT CAST(sum(m) AS BIGINT) AS TotalConfirmed
FROM (SELECT max(Confirmed) AS m FROM observations GROUP BY CountryOrRegion, ProvinceOrState)
