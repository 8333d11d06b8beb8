-- The sweep under original and restated labels.
-- uses: sweeps
SELECT population AS label_basis, threshold, alerts_generated, frauds, frauds_caught, precision, recall, f1
FROM sweeps
WHERE population IN ('original', 'restated')
