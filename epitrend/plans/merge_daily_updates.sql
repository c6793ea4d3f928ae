-- Upsert of well-formed delivered lines into the snapshots by day, trimmed country and province.
WITH d AS (
  SELECT file_name, line_no, landed_at,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM observation_lines WHERE line_no <> 1 AND line <> ''),
good AS (
  SELECT * FROM d WHERE len(f) = 8
    AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL))
    AND list_bool_and(list_transform([f[1], f[6], f[7], f[8]],
          lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)))),
upd AS (
  SELECT CAST(NULLIF(f[2], '') AS DATE) AS ObservationDate, trim(NULLIF(f[4], '')) AS CountryOrRegion,
         trim(NULLIF(f[3], '')) AS ProvinceOrState, NULLIF(f[5], '') AS LastUpdate,
         CAST(NULLIF(f[6], '') AS INTEGER) AS Confirmed, CAST(NULLIF(f[7], '') AS INTEGER) AS Deaths,
         CAST(NULLIF(f[8], '') AS INTEGER) AS Recovered,
         1 AS src, landed_at AS o1, line_no AS o2
  FROM good WHERE NULLIF(f[2], '') IS NOT NULL AND NULLIF(f[4], '') IS NOT NULL),
tgt AS (
  SELECT ObservationDate, trim(CountryOrRegion) AS CountryOrRegion, trim(ProvinceOrState) AS ProvinceOrState,
         LastUpdate, Confirmed, Deaths, Recovered, 0 AS src,
         coalesce(try_strptime(LastUpdate, '%Y-%m-%d %H:%M:%S'), try_strptime(LastUpdate, '%m/%d/%Y %H:%M'),
                  try_strptime(LastUpdate, '%Y-%m-%dT%H:%M:%S')) AS o1,
         SNo AS o2
  FROM observations WHERE ObservationDate IS NOT NULL AND CountryOrRegion IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ObservationDate, CountryOrRegion, ProvinceOrState
                               ORDER BY src DESC, o1 DESC NULLS LAST, o2 DESC NULLS LAST) AS rn
  FROM (SELECT * FROM upd UNION ALL SELECT * FROM tgt))
SELECT ObservationDate, CountryOrRegion, ProvinceOrState, LastUpdate, Confirmed, Deaths, Recovered,
       src = 1 AS FromUpdate
FROM ranked WHERE rn = 1
