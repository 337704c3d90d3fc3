-- label = 1 when TARGET is strictly above 0.5 (null and NaN give 0).
SELECT id, TARGET, CASE WHEN NOT isnan(TARGET) AND TARGET > 0.5 THEN 1 ELSE 0 END AS label
FROM train_actions
