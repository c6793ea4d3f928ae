-- Location days whose confirmed count leaps far beyond the median of the 28 daily steps before.
WITH k AS (
  SELECT CountryOrRegion, ProvinceOrState, ObservationDate, max(Confirmed) AS c
  FROM observations WHERE ObservationDate IS NOT NULL GROUP BY ALL HAVING max(Confirmed) IS NOT NULL),
s AS (
  SELECT *, CASE WHEN lag(c, 2) OVER w IS NOT NULL
                 THEN c::BIGINT - greatest(lag(c, 1) OVER w, lag(c, 2) OVER w) END AS step,
         row_number() OVER w AS rn
  FROM k WINDOW w AS (PARTITION BY CountryOrRegion, ProvinceOrState ORDER BY ObservationDate)),
u AS (
  SELECT a.CountryOrRegion, a.ProvinceOrState, a.rn, list(b.step) AS steps, median(b.step) AS usual
  FROM s a JOIN s b ON a.CountryOrRegion IS NOT DISTINCT FROM b.CountryOrRegion
    AND a.ProvinceOrState IS NOT DISTINCT FROM b.ProvinceOrState AND b.rn BETWEEN a.rn - 28 AND a.rn - 1
  WHERE b.step IS NOT NULL GROUP BY ALL HAVING count(*) = 28),
v AS (SELECT *, list_aggregate(list_transform(steps, lambda x: abs(x - usual)), 'median') AS spread FROM u)
SELECT s.CountryOrRegion, s.ProvinceOrState, s.ObservationDate, s.c AS Confirmed, s.step AS Step,
       v.usual::DOUBLE AS Usual, v.spread::DOUBLE AS Spread,
       EXISTS (SELECT 1 FROM s l WHERE l.CountryOrRegion IS NOT DISTINCT FROM s.CountryOrRegion
               AND l.ProvinceOrState IS NOT DISTINCT FROM s.ProvinceOrState AND l.rn > s.rn AND l.c < s.c) AS Reverted
FROM s JOIN v ON v.CountryOrRegion IS NOT DISTINCT FROM s.CountryOrRegion
  AND v.ProvinceOrState IS NOT DISTINCT FROM s.ProvinceOrState AND v.rn = s.rn
WHERE s.step > v.usual + 10 * greatest(v.spread, 1)
