WITH h AS (
  SELECT row_id, Exchange, Symbol, Shortname, Longname, Sector, Industry, CASE WHEN regexp_matches(Currentprice, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Currentprice AS DOUBLE) END AS Currentprice, CASE WHEN regexp_matches(Marketcap, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Marketcap AS DOUBLE) END AS Marketcap, CASE WHEN regexp_matches(Ebitda, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Ebitda AS DOUBLE) END AS Ebitda, CASE WHEN regexp_matches(Revenuegrowth, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Revenuegrowth AS DOUBLE) END AS Revenuegrowth, City, State, Country, CASE WHEN regexp_matches(Fulltimeemployees, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Fulltimeemployees AS DOUBLE) END AS Fulltimeemployees, Longbusinesssummary, CASE WHEN regexp_matches(Weight, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Weight AS DOUBLE) END AS Weight
  FROM holdings),
e AS (
  SELECT h.*, h.Marketcap / 1e9 AS MarketcapBillions, h.Weight * 100 AS WeightPercent,
         l.full_location, CASE WHEN NOT isnan(l.lat) THEN l.lat END AS lat, CASE WHEN NOT isnan(l.lon) THEN l.lon END AS lon
  FROM h LEFT JOIN locations l ON h.City IS NOT DISTINCT FROM l.City AND h.State IS NOT DISTINCT FROM l.State AND h.Country IS NOT DISTINCT FROM l.Country),
s AS (SELECT Sector, coalesce(sum(Weight), 0.0) AS total_weight, avg(Revenuegrowth) AS avg_revenue_growth,
       avg(MarketcapBillions) AS avg_marketcap_bil, count(Symbol) AS num_companies
FROM e GROUP BY Sector),
c AS (SELECT Country, coalesce(sum(Weight), 0.0) AS total_weight, count(Symbol) AS num_companies
FROM e GROUP BY Country),
t AS (SELECT (SELECT coalesce(sum(Weight), 0.0) FROM e) AS headline_weight,
             (SELECT coalesce(sum(total_weight), 0.0) FROM s) AS sector_weight,
             (SELECT coalesce(sum(total_weight), 0.0) FROM c) AS country_weight,
             (SELECT CAST(coalesce(sum(num_companies), 0) AS BIGINT) FROM s) AS sector_companies,
             (SELECT CAST(coalesce(sum(num_companies), 0) AS BIGINT) FROM c) AS country_companies)
SELECT *, (CASE WHEN isfinite(headline_weight) AND isfinite(sector_weight) THEN abs(headline_weight - sector_weight) <= 1e-9 * greatest(abs(headline_weight), abs(sector_weight)) ELSE headline_weight = sector_weight END) AND (CASE WHEN isfinite(headline_weight) AND isfinite(country_weight) THEN abs(headline_weight - country_weight) <= 1e-9 * greatest(abs(headline_weight), abs(country_weight)) ELSE headline_weight = country_weight END) AND (CASE WHEN isfinite(sector_weight) AND isfinite(country_weight) THEN abs(sector_weight - country_weight) <= 1e-9 * greatest(abs(sector_weight), abs(country_weight)) ELSE sector_weight = country_weight END) AS weights_agree,
       sector_companies = country_companies AS companies_agree FROM t
