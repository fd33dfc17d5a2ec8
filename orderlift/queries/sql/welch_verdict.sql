SELECT * EXCLUDE (var_control, var_target, p), round(p, 6) AS p_value,
       coalesce(p < 0.05, false) AS significant
FROM {{welch_test}}
