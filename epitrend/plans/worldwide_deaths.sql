-- Location peak deaths summed per country, then over countries.
WITH loc AS (SELECT CountryOrRegion, max(Deaths) AS m FROM observations GROUP BY CountryOrRegion, ProvinceOrState),
country AS (SELECT CountryOrRegion, sum(m) AS s FROM loc GROUP BY CountryOrRegion)
SELECT CAST(sum(s) AS BIGINT) AS WorldwideDeaths FROM country
