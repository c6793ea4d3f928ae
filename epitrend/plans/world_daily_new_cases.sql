-- World confirmed total per reported day and its change from the previous reported day.
WITH peaks AS (
  SELECT ObservationDate AS d, CountryOrRegion, ProvinceOrState, max(Confirmed) AS c
  FROM observations WHERE ObservationDate IS NOT NULL GROUP BY 1, 2, 3),
daily AS (SELECT d, CAST(sum(c) AS BIGINT) AS total FROM peaks GROUP BY d)
SELECT d AS ObservationDate, total AS TotalConfirmed,
       CASE WHEN lag(d) OVER (ORDER BY d) IS NULL THEN total
            ELSE total - lag(total) OVER (ORDER BY d) END AS NewCases
FROM daily ORDER BY d
