WITH members AS {{cohort_members}},
tests (test) AS (VALUES ('month_amount'), ('month_orders')),
pairs AS (
    SELECT 'month_amount' AS test, arm, base_amount AS x, offer_amount AS y FROM members
    UNION ALL SELECT 'month_orders', arm, base_orders, offer_orders FROM members
), slopes AS (
    SELECT test, avg(x) AS centre,
           CASE WHEN min(x) < max(x) THEN covar_samp(x, y) / var_samp(x) ELSE 0 END AS theta
    FROM tests LEFT JOIN pairs USING (test)
    GROUP BY test
), samples AS (
    SELECT test, arm, y - theta * (x - centre) AS value FROM pairs JOIN slopes USING (test)
)
SELECT test AS metric, theta, verdicts.* EXCLUDE (test)
FROM {{welch_verdict}} AS verdicts JOIN slopes USING (test)
