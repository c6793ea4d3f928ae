-- Location month peaks summed per month.
WITH peaks AS (
  SELECT strftime(ObservationDate, '%Y-%m') AS Month, CountryOrRegion, ProvinceOrState,
         max(Confirmed) AS maxCases, max(Deaths) AS maxDeaths
  FROM observations GROUP BY 1, 2, 3)
SELECT Month, CAST(sum(maxCases) AS BIGINT) AS totCumCases, CAST(sum(maxDeaths) AS BIGINT) AS totCumDeaths
FROM peaks GROUP BY Month ORDER BY Month NULLS FIRST
