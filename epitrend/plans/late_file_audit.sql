-- One row per delivery: report day, delay, re-delivery, data lines and malformed lines.
WITH d AS (
  SELECT file_name, landed_at, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM observation_lines),
r AS (
  SELECT *, line_no <> 1 AND line <> '' AS data,
         NOT (len(f) = 8
         AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL))
         AND list_bool_and(list_transform([f[1], f[6], f[7], f[8]],
              lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)))) AS bad
  FROM d),
g AS (
  SELECT file_name, landed_at, count(*) FILTER (WHERE data) AS DataLines,
         count(*) FILTER (WHERE data AND bad) AS MalformedLines
  FROM r GROUP BY file_name, landed_at),
n AS (
  SELECT *, CAST(try_strptime(split_part(regexp_extract(file_name, '([^/]*)$', 1), '.', 1), '%m-%d-%Y') AS DATE) AS ReportDate
  FROM g)
SELECT file_name, landed_at, ReportDate,
       CAST(CAST(landed_at AS DATE) - ReportDate AS INTEGER) AS DelayDays,
       landed_at > min(landed_at) OVER (PARTITION BY file_name) AS Redelivery,
       DataLines, MalformedLines
FROM n
