-- Largest Deaths over largest Confirmed per country.
SELECT CountryOrRegion, CAST(max(Deaths) AS DOUBLE) / NULLIF(max(Confirmed), 0) AS cfr
FROM observations GROUP BY CountryOrRegion
