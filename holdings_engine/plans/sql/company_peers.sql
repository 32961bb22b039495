WITH f AS (SELECT Symbol, Industry, CASE WHEN regexp_matches(Marketcap, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Marketcap AS DOUBLE) END AS cap, CASE WHEN regexp_matches(Revenuegrowth, '^[\t\n\x0B\f\r ]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z') THEN TRY_CAST(Revenuegrowth AS DOUBLE) END AS growth
           FROM holdings WHERE Symbol IS NOT NULL QUALIFY row_number() OVER (PARTITION BY Symbol ORDER BY row_id) = 1),
t AS (SELECT * FROM f WHERE Industry IS NOT NULL AND isfinite(cap))
SELECT a.Symbol, row_number() OVER (PARTITION BY a.Symbol ORDER BY abs(a.cap - b.cap), b.Symbol) AS position,
       b.Symbol AS peer_symbol, b.cap / 1e9 AS marketcap_bil, b.growth AS revenue_growth
FROM t a JOIN t b ON a.Industry = b.Industry AND a.Symbol <> b.Symbol QUALIFY position <= 5
