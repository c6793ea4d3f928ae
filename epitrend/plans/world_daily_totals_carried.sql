-- World totals for every calendar day with each location's last known counts carried forward.
WITH dated AS (SELECT * FROM observations WHERE ObservationDate IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(ObservationDate), max(ObservationDate), INTERVAL 1 DAY)) AS DATE) AS d
  FROM dated),
peaks AS (
  SELECT ObservationDate AS d, CountryOrRegion AS c, ProvinceOrState AS p, max(Confirmed) AS conf, max(Deaths) AS dea
  FROM dated GROUP BY 1, 2, 3),
locs AS (SELECT DISTINCT c, p FROM peaks),
grid AS (SELECT days.d, locs.c, locs.p FROM days CROSS JOIN locs),
carried AS (
  SELECT g.d,
         (SELECT conf FROM peaks k WHERE k.c IS NOT DISTINCT FROM g.c AND k.p IS NOT DISTINCT FROM g.p
            AND k.d <= g.d AND k.conf IS NOT NULL ORDER BY k.d DESC LIMIT 1) AS conf,
         (SELECT dea FROM peaks k WHERE k.c IS NOT DISTINCT FROM g.c AND k.p IS NOT DISTINCT FROM g.p
            AND k.d <= g.d AND k.dea IS NOT NULL ORDER BY k.d DESC LIMIT 1) AS dea
  FROM grid g),
reporting AS (SELECT d, count(*) AS n FROM peaks GROUP BY d)
SELECT c.d AS ObservationDate,
       CAST(coalesce(sum(c.conf), 0) AS BIGINT) AS CarriedConfirmed,
       CAST(coalesce(sum(c.dea), 0) AS BIGINT) AS CarriedDeaths,
       CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS Reporting
FROM carried c LEFT JOIN reporting r ON r.d = c.d
GROUP BY c.d ORDER BY c.d
