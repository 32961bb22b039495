SELECT City, State, Country, count(*) AS cache_rows, count(DISTINCT {'lat': lat, 'lon': lon}) AS coordinate_pairs
FROM locations GROUP BY City, State, Country HAVING count(*) >= 2
