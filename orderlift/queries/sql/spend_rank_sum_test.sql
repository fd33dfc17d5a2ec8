WITH ranked AS (
    SELECT arm, count(*) OVER (PARTITION BY cents) AS tied, rank() OVER (ORDER BY cents) AS low_rank
    FROM {{returning_customers}}
), sums AS (
    SELECT count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'target') AS n_target,
           count(*) AS n, nullif(n_control * n_target, 0) AS pairs,
           sum(low_rank + (tied - 1) / 2) FILTER (arm = 'target') AS rank_sum,
           sum(tied * tied - 1) AS ties, max(low_rank) > 1 AS varies
    FROM ranked
), tested AS (
    SELECT n_control, n_target,
           CASE WHEN pairs > 0 THEN rank_sum - n_target * (n_target + 1) / 2 END AS u_stat,
           u_stat / pairs AS win_probability,
           CASE WHEN varies
                THEN (u_stat - pairs / 2) / sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1))))
           END AS z_stat
    FROM sums
)
SELECT * FROM {{z_verdict}}
