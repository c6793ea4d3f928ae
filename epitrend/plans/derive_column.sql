-- Every row with Active = Confirmed - Deaths - Recovered.
SELECT *, CAST(Confirmed AS BIGINT) - Deaths - Recovered AS Active FROM observations
