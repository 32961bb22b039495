WITH a AS (SELECT row_id, CASE WHEN phrases_status < 400 AND json_valid(phrases_body) THEN phrases_body END AS j FROM summary_replies),
p AS (SELECT row_id, unnest(l) AS phrase, generate_subscripts(l, 1) AS position
      FROM (SELECT row_id, json_extract_string(j, '$.documents[0].keyPhrases[*]') AS l FROM a))
SELECT row_id, position, phrase FROM p
