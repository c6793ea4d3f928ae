-- Per country and month: summed location month peaks and the recovered and fatality shares.
WITH peaks AS (
  SELECT CountryOrRegion, strftime(ObservationDate, '%Y-%m') AS Month,
         max(Confirmed) AS c, max(Deaths) AS d, max(Recovered) AS r
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, Month),
monthly AS (
  SELECT CountryOrRegion, Month, CAST(sum(c) AS BIGINT) AS CumCases, CAST(sum(d) AS BIGINT) AS CumDeaths,
         CAST(sum(r) AS BIGINT) AS CumRecovered
  FROM peaks GROUP BY CountryOrRegion, Month)
SELECT CountryOrRegion, Month, CumCases, CumRecovered,
       CAST(CumRecovered AS DOUBLE) / NULLIF(CumCases, 0) AS RecoveryRate,
       CAST(CumDeaths AS DOUBLE) / NULLIF(CumCases, 0) AS FatalityRate
FROM monthly
