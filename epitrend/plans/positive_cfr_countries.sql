-- Lines of the country-ratio extract with a ratio above 0.
WITH t AS (
  SELECT _c0 AS Country,
         CASE WHEN regexp_full_match(trim(_c1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(_c1) AS DOUBLE) END AS cfr
  FROM report_extracts WHERE extract = 'country_cfr.csv')
SELECT Country, cfr FROM t WHERE cfr > 0
