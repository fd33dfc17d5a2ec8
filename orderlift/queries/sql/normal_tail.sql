-- P(Z > z_stat) for a standard normal Z, by Simpson's rule.
0.5 - z_stat / sqrt(2 * pi()) / 6000 * list_sum([
    exp(-pow(z_stat * i / 2000, 2) / 2) * CASE WHEN i IN (0, 2000) THEN 1 ELSE 2 + 2 * (i % 2) END
    FOR i IN range(2001)
])
