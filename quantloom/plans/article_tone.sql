-- Market tone and Fed tone over each deduplicated article's distinct words.
WITH d AS ({{dedupe_articles}}),
w AS (SELECT query_date, title,
             list_distinct(regexp_extract_all(lower(title || ' ' || description), '[\p{L}\p{N}_]+')) AS words
      FROM d),
c AS (SELECT query_date, title,
  len(list_intersect(words, ['surge', 'rally', 'gain', 'soar', 'jump', 'rise', 'bullish', 'strong', 'boom', 'recovery'])) AS pos,
  len(list_intersect(words, ['crash', 'plunge', 'fall', 'drop', 'decline', 'bearish', 'weak', 'slump', 'collapse', 'fear'])) AS neg,
  len(list_intersect(words, ['hike', 'tighten', 'hawkish', 'restrictive'])) AS hawk,
  len(list_intersect(words, ['cut', 'ease', 'dovish', 'accommodative', 'pivot', 'pause'])) AS dove
  FROM w)
SELECT query_date, title,
       CASE WHEN pos + neg = 0 THEN 0.0 ELSE (pos - neg) / (pos + neg) END AS tone,
       CASE WHEN hawk + dove = 0 THEN 0.0 ELSE (hawk - dove) / (hawk + dove) END AS fed_tone
FROM c
