-- Interior edges (0.2 .. 0.8 quantiles, interpolated, rounded, repeats merged) strictly below TARGET.
WITH e AS (
  SELECT list_sort(list_distinct(list_transform(
           quantile_cont(TARGET, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), lambda x: round(x, 12)))) AS edges
  FROM train_actions)
SELECT id, TARGET,
       len(list_filter(edges[2:len(edges) - 1], lambda x: x < TARGET))::INTEGER AS bin
FROM train_actions, e
