SELECT Symbol, count(*) AS num_rows FROM holdings WHERE Symbol IS NOT NULL GROUP BY Symbol HAVING count(*) >= 2
