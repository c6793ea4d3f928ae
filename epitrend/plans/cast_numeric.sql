-- Every number field of the eight extracts, read as a double.
WITH f AS (
  SELECT extract, line_no, '_c1' AS Field, _c1 AS Text FROM report_extracts
  WHERE extract IN ('country_deaths.csv', 'country_cases.csv', 'daily_new_cases.csv', 'country_cfr.csv',
                    'monthly_new_cases.csv', 'monthly_cumulative_cases.csv', 'world_monthly_cfr.csv')
  UNION ALL SELECT extract, line_no, '_c2', _c2 FROM report_extracts
  WHERE extract IN ('country_month_cfr.csv', 'world_monthly_cfr.csv')
  UNION ALL SELECT extract, line_no, '_c3', _c3 FROM report_extracts WHERE extract = 'world_monthly_cfr.csv')
SELECT extract AS Extract, line_no AS LineNo, Field, Text,
       CASE WHEN regexp_full_match(trim(Text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(Text) AS DOUBLE) END AS Number
FROM f
