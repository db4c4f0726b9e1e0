-- Keyword topic scores and relevance flags of each deduplicated article.
WITH d AS ({{dedupe_articles}}),
x AS (SELECT query_date, title, lower(title || ' ' || description) AS t FROM d),
s AS (SELECT query_date, title, [
  {'k': 'gold', 'v': (contains(t, 'gold')::INT + contains(t, 'xauusd')::INT + contains(t, 'gold price')::INT + contains(t, 'bullion')::INT + contains(t, 'precious metal')::INT + contains(t, 'gold futures')::INT + contains(t, 'comex gold')::INT) / 7.0},
  {'k': 'inflation', 'v': (contains(t, 'inflation')::INT + contains(t, 'cpi')::INT + contains(t, 'consumer prices')::INT + contains(t, 'price index')::INT + contains(t, 'cost of living')::INT + contains(t, 'pce')::INT) / 6.0},
  {'k': 'fed', 'v': (contains(t, 'federal reserve')::INT + contains(t, 'fed')::INT + contains(t, 'fomc')::INT + contains(t, 'powell')::INT + contains(t, 'rate hike')::INT + contains(t, 'rate cut')::INT + contains(t, 'monetary policy')::INT + contains(t, 'interest rate')::INT) / 8.0},
  {'k': 'geopolitical', 'v': (contains(t, 'war')::INT + contains(t, 'conflict')::INT + contains(t, 'sanctions')::INT + contains(t, 'military')::INT + contains(t, 'missile')::INT + contains(t, 'attack')::INT + contains(t, 'invasion')::INT + contains(t, 'nuclear')::INT + contains(t, 'tension')::INT) / 9.0},
  {'k': 'recession', 'v': (contains(t, 'recession')::INT + contains(t, 'slowdown')::INT + contains(t, 'downturn')::INT + contains(t, 'contraction')::INT + contains(t, 'economic decline')::INT + contains(t, 'gdp decline')::INT) / 6.0},
  {'k': 'banking', 'v': (contains(t, 'bank failure')::INT + contains(t, 'banking crisis')::INT + contains(t, 'bank run')::INT + contains(t, 'credit crunch')::INT + contains(t, 'financial stress')::INT + contains(t, 'liquidity')::INT) / 6.0},
  {'k': 'risk_off', 'v': (contains(t, 'safe haven')::INT + contains(t, 'flight to safety')::INT + contains(t, 'risk aversion')::INT + contains(t, 'market crash')::INT + contains(t, 'sell-off')::INT + contains(t, 'panic')::INT) / 6.0},
  {'k': 'oil', 'v': (contains(t, 'oil price')::INT + contains(t, 'crude oil')::INT + contains(t, 'opec')::INT + contains(t, 'petroleum')::INT + contains(t, 'energy prices')::INT + contains(t, 'oil supply')::INT) / 6.0},
  {'k': 'usd', 'v': (contains(t, 'dollar')::INT + contains(t, 'usd')::INT + contains(t, 'dxy')::INT + contains(t, 'dollar index')::INT + contains(t, 'greenback')::INT + contains(t, 'dollar strength')::INT + contains(t, 'dollar weakness')::INT) / 7.0}
  ] AS e FROM x),
f AS (SELECT query_date, title, list_filter(e, lambda z: z.v > 0) AS e FROM s)
SELECT query_date, title,
       map_from_entries(e) AS topics,
       len(list_filter(e, lambda z: z.k = 'gold')) > 0 AS is_gold_relevant,
       len(list_filter(e, lambda z: z.k = 'geopolitical')) > 0 AS is_geopolitical,
       len(list_filter(e, lambda z: z.k = 'fed')) > 0 AS is_fed_relevant
FROM f
