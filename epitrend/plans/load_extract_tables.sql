-- Rows and unreadable numbers of each of the eight extracts, also of those without lines.
WITH f(extract, numbers) AS (
  VALUES ('country_month_cfr.csv', [2]), ('country_deaths.csv', [1]), ('country_cases.csv', [1]),
         ('daily_new_cases.csv', [1]), ('country_cfr.csv', [1]), ('world_monthly_cfr.csv', [1, 2, 3]),
         ('monthly_new_cases.csv', [1]), ('monthly_cumulative_cases.csv', [1]))
SELECT replace(f.extract, '.csv', '') AS TableName, count(r.extract) AS LoadedRows,
       coalesce(sum(len(list_filter(numbers, lambda n: [_c1, _c2, _c3][n] IS NOT NULL AND NOT regexp_full_match(
         trim([_c1, _c2, _c3][n]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))), 0)::BIGINT AS UnreadableValues
FROM f LEFT JOIN report_extracts r ON r.extract = f.extract GROUP BY f.extract
