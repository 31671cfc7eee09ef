-- For every purchased item, the ten others that most of its buyers also bought.
WITH bought AS (
  SELECT DISTINCT user_id, item_id FROM behavior_log
  WHERE ts BETWEEN 1511539200 AND 1512316799 AND behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
), pairs AS (
  SELECT a.item_id, b.item_id AS related_item_id, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL
), ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY common_buyers DESC, related_item_id) AS INTEGER) AS rank,
    related_item_id, common_buyers
  FROM pairs
)
SELECT * FROM ranked WHERE rank <= 10
