-- The winning validation threshold.
-- uses: best_thresholds, threshold_sweep
SELECT threshold, monitoring_mode, floor_met, best.alerts_generated, best.precision, best.recall, best.f1
FROM best_thresholds AS best JOIN threshold_sweep USING (threshold)
WHERE population = 'validation' AND split = 'validation'
