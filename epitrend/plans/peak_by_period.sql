-- Largest value of each counter per exact location and month.
SELECT CAST(date_trunc('month', ObservationDate) AS DATE) AS Period, CountryOrRegion, ProvinceOrState,
       max(Confirmed) AS Confirmed, max(Deaths) AS Deaths, max(Recovered) AS Recovered
FROM observations GROUP BY 1, 2, 3
