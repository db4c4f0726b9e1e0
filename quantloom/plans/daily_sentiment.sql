-- Daily topic intensities, Fed hawkishness and tone from the scored articles.
WITH tp AS ({{article_topics}}), tn AS ({{article_tone}}),
s AS (SELECT tp.*, tn.tone, tn.fed_tone FROM tp JOIN tn USING (query_date, title)),
a AS (
  SELECT query_date AS date, count(*) AS total_articles, count(*) FILTER (WHERE is_gold_relevant) AS gold_articles,
         100 * avg(coalesce(topics['geopolitical'], 0)) AS geopolitical_tension,
         coalesce(50 + 50 * avg(CASE WHEN is_fed_relevant THEN fed_tone END), 50) AS fed_hawkishness,
         100 * avg(coalesce(topics['inflation'], 0)) AS inflation_scare,
         100 * avg(coalesce(topics['recession'], 0)) AS recession_fear,
         100 * avg(coalesce(topics['banking'], 0)) AS banking_stress,
         100 * avg(coalesce(topics['risk_off'], 0)) AS risk_off,
         100 * avg(coalesce(topics['gold'], 0)) AS gold_i,
         100 * avg(coalesce(topics['oil'], 0)) AS commodity_shock,
         avg(tone) AS overall_tone
  FROM s GROUP BY 1)
SELECT date, total_articles, gold_articles, geopolitical_tension, fed_hawkishness,
       100 - fed_hawkishness AS fed_dovishness, inflation_scare, recession_fear, banking_stress,
       risk_off, (risk_off + gold_i) / 2 AS safe_haven_demand, commodity_shock, overall_tone
FROM a
