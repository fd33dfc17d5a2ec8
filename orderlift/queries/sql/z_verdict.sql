-- Adds the one-sided p-value and the verdict to tested (..., z_stat).
SELECT * EXCLUDE (p), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS significant
FROM (SELECT *, {{normal_tail}} AS p FROM tested)
