-- Largest Deaths over largest Confirmed per country and calendar month, labelled 'M-yyyy'.
WITH g AS (
  SELECT CountryOrRegion, CAST(date_trunc('month', ObservationDate) AS DATE) AS m,
         CAST(max(Deaths) AS DOUBLE) / NULLIF(max(Confirmed), 0) AS r
  FROM observations GROUP BY 1, 2)
SELECT CountryOrRegion, strftime(m, '%-m-%Y') AS Month, r AS country_mortality_rate
FROM g ORDER BY CountryOrRegion ASC NULLS FIRST, Month ASC NULLS FIRST
