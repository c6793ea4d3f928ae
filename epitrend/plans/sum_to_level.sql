-- Location peaks summed per country.
WITH p AS (
  SELECT CountryOrRegion, max(Confirmed) AS c, max(Deaths) AS d, max(Recovered) AS r
  FROM observations GROUP BY CountryOrRegion, ProvinceOrState)
SELECT CountryOrRegion, CAST(sum(c) AS BIGINT) AS Confirmed, CAST(sum(d) AS BIGINT) AS Deaths,
       CAST(sum(r) AS BIGINT) AS Recovered
FROM p GROUP BY CountryOrRegion
