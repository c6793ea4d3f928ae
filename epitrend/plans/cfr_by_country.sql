-- Largest Deaths over largest Confirmed per country.
SELECT CountryOrRegion, CAST(max(Deaths) AS DOUBLE) / NULLIF(max(Confirmed), 0) AS country_mortality_rate
FROM observations GROUP BY CountryOrRegion
ORDER BY country_mortality_rate DESC NULLS LAST, CountryOrRegion ASC NULLS FIRST
