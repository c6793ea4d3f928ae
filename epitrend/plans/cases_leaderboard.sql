-- The ten lines of the country-cases extract with the most cases, a missing count as 0.
WITH t AS (
  SELECT _c0 AS CountryRegion,
         CASE WHEN regexp_full_match(trim(coalesce(_c1, '0')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(CAST(trim(coalesce(_c1, '0')) AS DOUBLE) AS BIGINT) END AS Cases
  FROM report_extracts WHERE extract = 'country_cases.csv')
SELECT CountryRegion, Cases FROM t ORDER BY Cases DESC NULLS LAST, CountryRegion ASC NULLS FIRST LIMIT 10
