-- Target bins and their position among the distinct bins that occur.
WITH e AS (
  SELECT list_sort(list_distinct(list_transform(
           quantile_cont(TARGET, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), lambda x: round(x, 12)))) AS edges
  FROM train_actions),
b AS (SELECT id, len(list_filter(edges[2:len(edges) - 1], lambda x: x < TARGET))::INTEGER AS bin
      FROM train_actions, e),
d AS (SELECT list_sort(list_distinct(list(bin))) AS bins FROM b)
SELECT id, bin, (list_position(bins, bin) - 1)::INTEGER AS label_index FROM b, d
