-- The model inputs of every labelled payment.
-- uses: all_features
SELECT * FROM all_features WHERE split IS NOT NULL
