-- The hours that are known.
-- uses: hours
SELECT * FROM hours WHERE hour_proxy IS NOT NULL
