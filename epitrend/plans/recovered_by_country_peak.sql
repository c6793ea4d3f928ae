-- Sum over countries of each country's single largest Recovered.
SELECT CAST(sum(m) AS BIGINT) AS TotalConfirmedRecoveries
FROM (SELECT max(Recovered) AS m FROM observations GROUP BY CountryOrRegion)
