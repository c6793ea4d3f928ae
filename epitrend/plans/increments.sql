-- Monthly world totals as increments over each measure's next smaller value.
WITH p AS (
  SELECT strftime(ObservationDate, '%Y-%m') AS Month, max(Confirmed) AS c, max(Deaths) AS d
  FROM observations GROUP BY 1, CountryOrRegion, ProvinceOrState),
t AS (SELECT Month, CAST(sum(c) AS BIGINT) AS totCumCases, CAST(sum(d) AS BIGINT) AS totCumDeaths FROM p GROUP BY Month)
SELECT Month, totCumCases, totCumDeaths,
       totCumCases - coalesce(lag(totCumCases) OVER (ORDER BY totCumCases NULLS FIRST, Month NULLS FIRST), 0) AS new_totCumCases,
       totCumDeaths - coalesce(lag(totCumDeaths) OVER (ORDER BY totCumDeaths NULLS FIRST, Month NULLS FIRST), 0) AS new_totCumDeaths
FROM t
