-- Cleaned observations: normalised names, aliases mapped, one spelling per name, parsed update times.
WITH kept AS (
  SELECT *, regexp_replace(nfc_normalize(CountryOrRegion), '^\s+|\s+$', '', 'g') AS cc
  FROM observations WHERE ObservationDate IS NOT NULL AND CountryOrRegion IS NOT NULL),
a AS (
  SELECT lower(regexp_replace(nfc_normalize(alias), '^\s+|\s+$', '', 'g')) AS akey,
         min(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) AS target
  FROM country_aliases GROUP BY 1),
m AS (SELECT kept.*, coalesce(a.target, kept.cc) AS mc FROM kept LEFT JOIN a ON lower(kept.cc) = a.akey),
f AS (SELECT lower(mc) AS k, mc, count(*) AS freq FROM m GROUP BY 1, 2),
b AS (
  SELECT k, mc AS canonical
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY freq DESC, mc ASC) AS rn FROM f) WHERE rn = 1)
SELECT SNo, ObservationDate,
       NULLIF(regexp_replace(nfc_normalize(ProvinceOrState), '^\s+|\s+$', '', 'g'), '') AS ProvinceOrState,
       b.canonical AS CountryOrRegion,
       coalesce(try_strptime(LastUpdate, '%Y-%m-%d %H:%M:%S'), try_strptime(LastUpdate, '%m/%d/%Y %H:%M'),
                try_strptime(LastUpdate, '%Y-%m-%dT%H:%M:%S')) AS LastUpdate,
       Confirmed, Deaths, Recovered
FROM m JOIN b ON lower(m.mc) = b.k
