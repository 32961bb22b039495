WITH h AS (
  SELECT row_id, Exchange, Symbol, Shortname, Longname, Sector, Industry, CASE WHEN regexp_matches(Currentprice, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Currentprice AS DOUBLE) END AS Currentprice, CASE WHEN regexp_matches(Marketcap, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Marketcap AS DOUBLE) END AS Marketcap, CASE WHEN regexp_matches(Ebitda, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Ebitda AS DOUBLE) END AS Ebitda, CASE WHEN regexp_matches(Revenuegrowth, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Revenuegrowth AS DOUBLE) END AS Revenuegrowth, City, State, Country, CASE WHEN regexp_matches(Fulltimeemployees, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Fulltimeemployees AS DOUBLE) END AS Fulltimeemployees, Longbusinesssummary, CASE WHEN regexp_matches(Weight, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Weight AS DOUBLE) END AS Weight
  FROM holdings),
e AS (
  SELECT h.*, h.Marketcap / 1e9 AS MarketcapBillions, h.Weight * 100 AS WeightPercent,
         l.full_location, CASE WHEN NOT isnan(l.lat) THEN l.lat END AS lat, CASE WHEN NOT isnan(l.lon) THEN l.lon END AS lon
  FROM h LEFT JOIN locations l ON h.City IS NOT DISTINCT FROM l.City AND h.State IS NOT DISTINCT FROM l.State AND h.Country IS NOT DISTINCT FROM l.Country),
bc AS (SELECT Country FROM e WHERE Country IS NOT NULL GROUP BY Country ORDER BY count(*) DESC, Country LIMIT 1),
bs AS (SELECT Sector FROM e WHERE Country = (SELECT Country FROM bc) AND Sector IS NOT NULL GROUP BY Sector ORDER BY count(*) DESC, Sector LIMIT 1),
sym AS (SELECT min(Symbol) AS Symbol FROM (SELECT DISTINCT Symbol FROM e WHERE Symbol IS NOT NULL AND Country = (SELECT Country FROM bc) AND Sector = (SELECT Sector FROM bs))),
pick AS (SELECT * FROM e WHERE Country = (SELECT Country FROM bc) AND Sector = (SELECT Sector FROM bs)
         AND Symbol = (SELECT Symbol FROM sym) ORDER BY row_id LIMIT 1),
card AS (SELECT Symbol, coalesce(Longname, Symbol) || ' (' || Symbol || ')' AS name_label,
       'Sector: ' || coalesce(Sector, '') || ' | Industry: ' || coalesce(Industry, '') AS sector_label,
       'Headquarters: ' || coalesce(City, '') || ', ' || coalesce(State, '') || ', ' || coalesce(Country, '') AS hq_label,
       CASE WHEN Weight IS NOT NULL THEN format('{:.2f}', Weight) END AS weight_label, CASE WHEN MarketcapBillions IS NOT NULL THEN format('{:.2f}', MarketcapBillions) END AS marketcap_label,
       CASE WHEN Revenuegrowth IS NOT NULL THEN format('{:.2f}%', (Revenuegrowth) * 100) END AS growth_label, coalesce(Longbusinesssummary, 'No summary available.') AS summary FROM pick),
r AS (SELECT City, State, Country, lat, lon, coalesce(sum(Marketcap), 0.0) AS total_marketcap,
       coalesce(sum(Weight), 0.0) AS total_weight, count(Symbol) AS num_companies
FROM e WHERE lat IS NOT NULL AND lon IS NOT NULL AND Sector = (SELECT Sector FROM bs) GROUP BY City, State, Country, lat, lon),
x AS (SELECT row_number() OVER (ORDER BY total_marketcap DESC NULLS LAST, City ASC NULLS LAST, State ASC NULLS LAST, Country ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS position, * FROM r QUALIFY position <= 20),
c AS (SELECT row_number() OVER (ORDER BY Country) AS position, Country AS label FROM (SELECT DISTINCT Country FROM e WHERE Country IS NOT NULL)),
s AS (SELECT row_number() OVER (ORDER BY Sector) AS position, Sector AS label
      FROM (SELECT DISTINCT Sector FROM e WHERE Sector IS NOT NULL AND Country = (SELECT Country FROM bc))),
y AS (SELECT row_number() OVER (ORDER BY Symbol) AS position, Symbol AS label
      FROM (SELECT DISTINCT Symbol FROM e WHERE Symbol IS NOT NULL AND Country = (SELECT Country FROM bc) AND Sector = (SELECT Sector FROM bs))),
m AS (SELECT position, coalesce(City, '') || ', ' || coalesce(State, '') || ', ' || coalesce(Country, '') AS label,
             lat, lon, total_marketcap, total_weight, num_companies FROM x)
SELECT 'countries' AS panel, position, label, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
       NULL::DOUBLE AS total_marketcap, NULL::DOUBLE AS total_weight, NULL::BIGINT AS num_companies FROM c
UNION ALL SELECT 'sectors', position, label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM s
UNION ALL SELECT 'symbols', position, label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM y
UNION ALL SELECT 'card', 1, name_label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM card
UNION ALL SELECT 'card', 2, sector_label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM card
UNION ALL SELECT 'card', 3, hq_label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM card
UNION ALL SELECT 'card', 4, weight_label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM card
UNION ALL SELECT 'card', 5, marketcap_label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM card
UNION ALL SELECT 'card', 6, growth_label, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM card
UNION ALL SELECT 'card', 7, summary, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::BIGINT FROM card
UNION ALL SELECT 'map', * FROM m
UNION ALL SELECT 'cities', position, label, NULL, NULL, total_marketcap, total_weight, num_companies FROM m
UNION ALL SELECT 'centre', 1, NULL, avg(lat), avg(lon), NULL, NULL, NULL FROM m HAVING count(*) > 0
