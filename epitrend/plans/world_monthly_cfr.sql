-- New cases, new deaths and their ratio as two-decimal text, per month.
WITH peaks AS (
  SELECT strftime(ObservationDate, '%Y-%m') AS Month, CountryOrRegion, ProvinceOrState,
         max(Confirmed) AS maxCases, max(Deaths) AS maxDeaths
  FROM observations GROUP BY 1, 2, 3),
totals AS (
  SELECT Month, CAST(sum(maxCases) AS BIGINT) AS totCumCases, CAST(sum(maxDeaths) AS BIGINT) AS totCumDeaths
  FROM peaks GROUP BY Month),
prev AS (
  SELECT Month, totCumCases,
         coalesce(lag(totCumCases) OVER (ORDER BY totCumCases ASC NULLS FIRST, Month ASC NULLS FIRST), 0) AS prevMonthCases,
         totCumDeaths,
         coalesce(lag(totCumDeaths) OVER (ORDER BY totCumDeaths ASC NULLS FIRST, Month ASC NULLS FIRST), 0) AS prevMonthDeaths
  FROM totals),
new AS (
  SELECT Month, CAST(totCumCases - prevMonthCases AS BIGINT) AS newCases,
         CAST(totCumDeaths - prevMonthDeaths AS BIGINT) AS newDeaths
  FROM prev)
SELECT Month, newCases, newDeaths,
       CASE WHEN newCases <> 0 AND newDeaths IS NOT NULL
            THEN format('{:,.2f}', CAST(newDeaths AS DOUBLE) / newCases) END AS CFR
FROM new ORDER BY Month NULLS FIRST
