-- The winning threshold of each population.
-- uses: sweeps
SELECT *, (precision >= 0.4)::INT AS floor_met
FROM sweeps
QUALIFY row_number() OVER (PARTITION BY population
                           ORDER BY floor_met DESC, f1 DESC, floor_met * precision DESC, threshold) = 1
