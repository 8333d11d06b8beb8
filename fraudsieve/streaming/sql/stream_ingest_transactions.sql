-- Each live payment once, with its day and lateness.
-- uses: live_payments
SELECT * EXCLUDE (received_at), floor(time_sec / 86400)::BIGINT AS day_no,
       if(date_diff('microsecond', TIMESTAMP '2025-03-03', received_at) / 1e6 - time_sec > 3600, 1, 0) AS is_late
FROM live_payments
