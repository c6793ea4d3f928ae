-- Countries whose ratio in 8-2020 is strictly above 0.01, highest first.
WITH t AS (
  SELECT _c0 AS Country, _c1 AS m,
         CASE WHEN regexp_full_match(trim(_c2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(_c2) AS DOUBLE) END AS cfr
  FROM report_extracts WHERE extract = 'country_month_cfr.csv')
SELECT Country, cfr FROM t WHERE m = '8-2020' AND cfr > 0.01
ORDER BY cfr DESC, Country NULLS FIRST
