-- The head of the queue.
-- uses: alert_queue
SELECT * FROM alert_queue WHERE queue_rank <= 100
