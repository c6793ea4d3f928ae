-- The ten days with the largest step from the next smaller daily world total.
WITH peaks AS (
  SELECT ObservationDate AS d, CountryOrRegion, ProvinceOrState, max(Confirmed) AS c
  FROM observations GROUP BY 1, 2, 3),
daily AS (SELECT d, CAST(sum(c) AS BIGINT) AS total FROM peaks GROUP BY d),
steps AS (
  SELECT d, CAST(total - coalesce(lag(total) OVER (ORDER BY total ASC NULLS FIRST, d ASC NULLS FIRST), 0) AS BIGINT) AS NewCases
  FROM daily)
SELECT strftime(d, '%-m-%-d-%Y') AS Day, NewCases
FROM steps ORDER BY NewCases DESC NULLS LAST, d ASC NULLS FIRST
LIMIT 10
