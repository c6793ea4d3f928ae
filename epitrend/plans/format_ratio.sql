-- Country ratios of peaks as text with two decimals.
SELECT CountryOrRegion,
       CASE WHEN max(Confirmed) <> 0 THEN format('{:,.2f}', CAST(max(Deaths) AS DOUBLE) / max(Confirmed)) END AS cfr
FROM observations GROUP BY CountryOrRegion
