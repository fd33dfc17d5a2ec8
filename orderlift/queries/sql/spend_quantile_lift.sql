WITH arms AS (
    SELECT arm, list(cents ORDER BY cents) AS sorted FROM {{returning_customers}} GROUP BY arm
), places AS (
    SELECT arm, sorted, pct, pct * (len(sorted) - 1) AS hundredths
    FROM (SELECT *, unnest(range(1, 100)) AS pct FROM arms)
), quantiles AS (
    SELECT arm, pct,
           (sorted[hundredths // 100 + 1] * (100 - hundredths % 100)
            + sorted[(hundredths + 99) // 100 + 1] * (hundredths % 100)) / 10000 AS spend
    FROM places
)
SELECT pct::INTEGER AS pct,
       max(spend) FILTER (arm = 'control') AS spend_control,
       max(spend) FILTER (arm = 'target') AS spend_target,
       round(spend_target - spend_control, 6) AS difference,
       CASE WHEN spend_control > 0 THEN round(spend_target / spend_control - 1, 6) END AS lift
FROM range(1, 100) AS percents (pct) LEFT JOIN quantiles USING (pct)
GROUP BY pct
