-- Largest value of each counter per exact location.
SELECT CountryOrRegion, ProvinceOrState, max(Confirmed) AS Confirmed, max(Deaths) AS Deaths, max(Recovered) AS Recovered
FROM observations GROUP BY CountryOrRegion, ProvinceOrState
