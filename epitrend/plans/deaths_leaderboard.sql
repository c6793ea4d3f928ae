-- The ten lines of the country-deaths extract with the most deaths, read as numbers.
WITH t AS (
  SELECT _c0 AS Country,
         CASE WHEN regexp_full_match(trim(_c1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(CAST(trim(_c1) AS DOUBLE) AS BIGINT) END AS Deaths
  FROM report_extracts WHERE extract = 'country_deaths.csv')
SELECT Country, Deaths FROM t ORDER BY Deaths DESC NULLS LAST, Country ASC NULLS FIRST LIMIT 10
