WITH h AS (
  SELECT row_id, Exchange, Symbol, Shortname, Longname, Sector, Industry, CASE WHEN regexp_matches(Currentprice, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Currentprice AS DOUBLE) END AS Currentprice, CASE WHEN regexp_matches(Marketcap, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Marketcap AS DOUBLE) END AS Marketcap, CASE WHEN regexp_matches(Ebitda, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Ebitda AS DOUBLE) END AS Ebitda, CASE WHEN regexp_matches(Revenuegrowth, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Revenuegrowth AS DOUBLE) END AS Revenuegrowth, City, State, Country, CASE WHEN regexp_matches(Fulltimeemployees, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Fulltimeemployees AS DOUBLE) END AS Fulltimeemployees, Longbusinesssummary, CASE WHEN regexp_matches(Weight, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Weight AS DOUBLE) END AS Weight
  FROM holdings),
raw AS (SELECT * FROM holdings)
SELECT 'Currentprice' AS column_name, count(*) FILTER (WHERE raw.Currentprice IS NULL) AS null_values,
       count(*) FILTER (WHERE h.Currentprice IS NOT NULL) AS parsed_values,
       count(*) FILTER (WHERE raw.Currentprice IS NOT NULL AND h.Currentprice IS NULL) AS bad_values
FROM raw JOIN h USING (row_id)
UNION ALL
SELECT 'Marketcap' AS column_name, count(*) FILTER (WHERE raw.Marketcap IS NULL) AS null_values,
       count(*) FILTER (WHERE h.Marketcap IS NOT NULL) AS parsed_values,
       count(*) FILTER (WHERE raw.Marketcap IS NOT NULL AND h.Marketcap IS NULL) AS bad_values
FROM raw JOIN h USING (row_id)
UNION ALL
SELECT 'Ebitda' AS column_name, count(*) FILTER (WHERE raw.Ebitda IS NULL) AS null_values,
       count(*) FILTER (WHERE h.Ebitda IS NOT NULL) AS parsed_values,
       count(*) FILTER (WHERE raw.Ebitda IS NOT NULL AND h.Ebitda IS NULL) AS bad_values
FROM raw JOIN h USING (row_id)
UNION ALL
SELECT 'Revenuegrowth' AS column_name, count(*) FILTER (WHERE raw.Revenuegrowth IS NULL) AS null_values,
       count(*) FILTER (WHERE h.Revenuegrowth IS NOT NULL) AS parsed_values,
       count(*) FILTER (WHERE raw.Revenuegrowth IS NOT NULL AND h.Revenuegrowth IS NULL) AS bad_values
FROM raw JOIN h USING (row_id)
UNION ALL
SELECT 'Fulltimeemployees' AS column_name, count(*) FILTER (WHERE raw.Fulltimeemployees IS NULL) AS null_values,
       count(*) FILTER (WHERE h.Fulltimeemployees IS NOT NULL) AS parsed_values,
       count(*) FILTER (WHERE raw.Fulltimeemployees IS NOT NULL AND h.Fulltimeemployees IS NULL) AS bad_values
FROM raw JOIN h USING (row_id)
UNION ALL
SELECT 'Weight' AS column_name, count(*) FILTER (WHERE raw.Weight IS NULL) AS null_values,
       count(*) FILTER (WHERE h.Weight IS NOT NULL) AS parsed_values,
       count(*) FILTER (WHERE raw.Weight IS NOT NULL AND h.Weight IS NULL) AS bad_values
FROM raw JOIN h USING (row_id)
