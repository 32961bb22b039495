WITH h AS (
  SELECT row_id, Exchange, Symbol, Shortname, Longname, Sector, Industry, CASE WHEN regexp_matches(Currentprice, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Currentprice AS DOUBLE) END AS Currentprice, CASE WHEN regexp_matches(Marketcap, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Marketcap AS DOUBLE) END AS Marketcap, CASE WHEN regexp_matches(Ebitda, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Ebitda AS DOUBLE) END AS Ebitda, CASE WHEN regexp_matches(Revenuegrowth, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Revenuegrowth AS DOUBLE) END AS Revenuegrowth, City, State, Country, CASE WHEN regexp_matches(Fulltimeemployees, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Fulltimeemployees AS DOUBLE) END AS Fulltimeemployees, Longbusinesssummary, CASE WHEN regexp_matches(Weight, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Weight AS DOUBLE) END AS Weight
  FROM holdings),
e AS (
  SELECT h.*, h.Marketcap / 1e9 AS MarketcapBillions, h.Weight * 100 AS WeightPercent,
         l.full_location, CASE WHEN NOT isnan(l.lat) THEN l.lat END AS lat, CASE WHEN NOT isnan(l.lon) THEN l.lon END AS lon
  FROM h LEFT JOIN locations l ON h.City IS NOT DISTINCT FROM l.City AND h.State IS NOT DISTINCT FROM l.State AND h.Country IS NOT DISTINCT FROM l.Country),
r AS (SELECT City, State, Country, lat, lon, coalesce(sum(Marketcap), 0.0) AS total_marketcap,
       coalesce(sum(Weight), 0.0) AS total_weight, count(Symbol) AS num_companies
FROM e WHERE lat IS NOT NULL AND lon IS NOT NULL  GROUP BY City, State, Country, lat, lon),
x AS (SELECT row_number() OVER (ORDER BY total_marketcap DESC NULLS LAST, City ASC NULLS LAST, State ASC NULLS LAST, Country ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS position, * FROM r QUALIFY position <= 20)
SELECT avg(lat) AS centre_lat, avg(lon) AS centre_lon FROM x
