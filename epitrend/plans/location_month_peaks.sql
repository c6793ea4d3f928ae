-- Largest Confirmed and Deaths per 'yyyy-MM' month and exact location.
SELECT strftime(ObservationDate, '%Y-%m') AS Month, CountryOrRegion, ProvinceOrState,
       max(Confirmed) AS maxCases, max(Deaths) AS maxDeaths
FROM observations
GROUP BY 1, 2, 3
