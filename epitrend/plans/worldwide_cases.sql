-- World confirmed cases on the latest date, over the locations reporting that day.
WITH peaks AS (
  SELECT CountryOrRegion, ProvinceOrState, max(Confirmed) AS c
  FROM observations
  WHERE ObservationDate = (SELECT max(ObservationDate) FROM observations)
  GROUP BY 1, 2)
SELECT CAST(sum(c) AS BIGINT) AS WorldwideCases FROM peaks
