-- Malformed data lines with the first reason they fail: field count, date, then numbers.
WITH d AS (
  SELECT file_name, line_no, landed_at, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM observation_lines WHERE line_no <> 1 AND line <> ''),
r AS (
  SELECT *, CASE
      WHEN len(f) <> 8 THEN 'field_count'
      WHEN NOT (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL)) THEN 'bad_date'
      WHEN NOT list_bool_and(list_transform([f[1], f[6], f[7], f[8]],
              lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))) THEN 'bad_number'
    END AS reason
  FROM d)
SELECT file_name, line_no, landed_at, line, reason FROM r WHERE reason IS NOT NULL
