-- Each week at the winning threshold of the week before.
-- uses: sweeps, best_thresholds
SELECT try_cast(tuned.population AS BIGINT) AS week_no, tuned.threshold, tuned.alerts_generated, tuned.frauds_caught,
       tuned.precision, tuned.recall, tuned.f1, fixed.f1 AS fixed_f1
FROM sweeps AS tuned
JOIN best_thresholds AS earlier
  ON (try_cast(earlier.population AS BIGINT) + 1)::VARCHAR = tuned.population AND earlier.threshold = tuned.threshold
JOIN sweeps AS fixed ON fixed.population = tuned.population AND fixed.threshold = 0.5
