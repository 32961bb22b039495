WITH a AS (SELECT row_id, CASE WHEN phrases_status < 400 AND json_valid(phrases_body) THEN phrases_body END AS j FROM summary_replies),
p AS (SELECT row_id, unnest(l) AS phrase, generate_subscripts(l, 1) AS position
      FROM (SELECT row_id, json_extract_string(j, '$.documents[0].keyPhrases[*]') AS l FROM a)),
l AS (SELECT DISTINCT row_id, lower(regexp_replace(phrase, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS phrase FROM p),
n AS (SELECT Sector, phrase, count(*) AS num_lines FROM l JOIN holdings USING (row_id) WHERE phrase <> '' GROUP BY Sector, phrase)
SELECT Sector, row_number() OVER (PARTITION BY Sector ORDER BY num_lines DESC, phrase) AS position, phrase, num_lines FROM n QUALIFY position <= 20
