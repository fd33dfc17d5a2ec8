-- Welch's test for each row of tests (test), over samples (test, arm, value).
WITH moments AS (
    SELECT test,
           count(value) FILTER (arm = 'control') AS n_control,
           count(value) FILTER (arm = 'target') AS n_target,
           round(avg(value) FILTER (arm = 'control'), 12) AS mean_control,
           round(avg(value) FILTER (arm = 'target'), 12) AS mean_target,
           round(var_samp(value) FILTER (arm = 'control'), 12) AS var_control,
           round(var_samp(value) FILTER (arm = 'target'), 12) AS var_target
    FROM tests LEFT JOIN samples USING (test)
    GROUP BY test
), errors AS (
    SELECT *, var_control / n_control AS c, var_target / n_target AS t FROM moments
), tested AS (
    SELECT * EXCLUDE (c, t),
           CASE WHEN mean_control > 0 THEN mean_target / mean_control - 1 END AS lift,
           CASE WHEN c + t > 0 THEN (mean_target - mean_control) / sqrt(c + t) END AS t_stat,
           CASE WHEN c + t > 0
                THEN pow(c + t, 2) / (c * c / (n_control - 1) + t * t / (n_target - 1)) END AS dof
    FROM errors
)
SELECT *, {{student_tail}} AS p FROM tested
