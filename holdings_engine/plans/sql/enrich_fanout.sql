SELECT row_id, count(*) AS matches FROM holdings h JOIN locations l ON h.City IS NOT DISTINCT FROM l.City AND h.State IS NOT DISTINCT FROM l.State AND h.Country IS NOT DISTINCT FROM l.Country
GROUP BY row_id HAVING count(*) >= 2
