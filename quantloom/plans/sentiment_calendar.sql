-- One sentiment row per calendar day of the 30 days up to 2026-06-30.
WITH d AS ({{daily_sentiment}}),
days AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-05-31', DATE '2026-06-30', INTERVAL 1 DAY) g(x))
SELECT days.date,
       coalesce(d.total_articles, 0) AS total_articles, coalesce(d.gold_articles, 0) AS gold_articles,
       coalesce(d.geopolitical_tension, 50) AS geopolitical_tension, coalesce(d.fed_hawkishness, 50) AS fed_hawkishness,
       coalesce(d.fed_dovishness, 50) AS fed_dovishness, coalesce(d.inflation_scare, 50) AS inflation_scare,
       coalesce(d.recession_fear, 50) AS recession_fear, coalesce(d.banking_stress, 50) AS banking_stress,
       coalesce(d.risk_off, 50) AS risk_off, coalesce(d.safe_haven_demand, 50) AS safe_haven_demand,
       coalesce(d.commodity_shock, 50) AS commodity_shock, coalesce(d.overall_tone, 0) AS overall_tone
FROM days LEFT JOIN d USING (date)
