-- Monthly world totals with each measure's next smaller value as "previous".
WITH peaks AS (
  SELECT strftime(ObservationDate, '%Y-%m') AS Month, CountryOrRegion, ProvinceOrState,
         max(Confirmed) AS maxCases, max(Deaths) AS maxDeaths
  FROM observations GROUP BY 1, 2, 3),
totals AS (
  SELECT Month, CAST(sum(maxCases) AS BIGINT) AS totCumCases, CAST(sum(maxDeaths) AS BIGINT) AS totCumDeaths
  FROM peaks GROUP BY Month)
SELECT Month, totCumCases,
       CAST(coalesce(lag(totCumCases) OVER (ORDER BY totCumCases ASC NULLS FIRST, Month ASC NULLS FIRST), 0) AS BIGINT) AS prevMonthCases,
       totCumDeaths,
       CAST(coalesce(lag(totCumDeaths) OVER (ORDER BY totCumDeaths ASC NULLS FIRST, Month ASC NULLS FIRST), 0) AS BIGINT) AS prevMonthDeaths
FROM totals ORDER BY Month NULLS FIRST
