-- P(T > t_stat) at dof degrees of freedom: Simpson's rule, after substituting t = sqrt(dof) tan x.
0.5 - exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * atan(t_stat / sqrt(dof)) / 6000
    * list_sum([
        pow(cos(atan(t_stat / sqrt(dof)) * i / 2000), dof - 1)
        * CASE WHEN i IN (0, 2000) THEN 1 ELSE 2 + 2 * (i % 2) END
        FOR i IN range(2001)
    ])
