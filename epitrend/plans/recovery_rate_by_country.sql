-- Largest Recovered over largest Confirmed per country.
SELECT CountryOrRegion, CAST(max(Recovered) AS DOUBLE) / NULLIF(max(Confirmed), 0) AS recovery_rate
FROM observations GROUP BY CountryOrRegion
ORDER BY recovery_rate DESC NULLS LAST, CountryOrRegion ASC NULLS FIRST
