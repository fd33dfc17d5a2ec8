WITH boxed AS (
    SELECT *, quantile_cont(cents, 0.25) OVER () AS q1, quantile_cont(cents, 0.75) OVER () AS q3
    FROM {{returning_customers}}
), judged AS (
    SELECT *, cents BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM boxed
), compared AS (SELECT * FROM judged WHERE inside)
SELECT metric,
       (SELECT count(*) FROM judged WHERE NOT inside AND arm = 'control') AS removed_control,
       (SELECT count(*) FROM judged WHERE NOT inside AND arm = 'target') AS removed_target,
       * EXCLUDE (metric)
FROM {{metric_verdicts}}
