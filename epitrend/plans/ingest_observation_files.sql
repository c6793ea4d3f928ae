-- Every data line of the delivered files as a typed row; malformed lines give NULL in all eight columns.
WITH d AS (
  SELECT file_name, line_no, landed_at,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM observation_lines WHERE line_no <> 1 AND line <> ''),
v AS (
  SELECT *, len(f) = 8
        AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL))
        AND list_bool_and(list_transform([f[1], f[6], f[7], f[8]],
              lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))) AS ok
  FROM d)
SELECT file_name, line_no, landed_at,
       CASE WHEN ok THEN CAST(NULLIF(f[1], '') AS INTEGER) END AS SNo,
       CASE WHEN ok THEN CAST(NULLIF(f[2], '') AS DATE) END AS ObservationDate,
       CASE WHEN ok THEN NULLIF(f[3], '') END AS ProvinceOrState,
       CASE WHEN ok THEN NULLIF(f[4], '') END AS CountryOrRegion,
       CASE WHEN ok THEN NULLIF(f[5], '') END AS LastUpdate,
       CASE WHEN ok THEN CAST(NULLIF(f[6], '') AS INTEGER) END AS Confirmed,
       CASE WHEN ok THEN CAST(NULLIF(f[7], '') AS INTEGER) END AS Deaths,
       CASE WHEN ok THEN CAST(NULLIF(f[8], '') AS INTEGER) END AS Recovered
FROM v
