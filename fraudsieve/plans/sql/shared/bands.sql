-- The risk bands, each from its lowest score up to but not including the next.
SELECT * REPLACE (lowest::DOUBLE AS lowest, beyond::DOUBLE AS beyond)
FROM (VALUES (0.0, 0.3, 'Low', 'Monitor', 'No immediate action; keep monitoring'),
             (0.3, 0.7, 'Medium', 'Queue', 'Queue for analyst review if capacity allows'),
             (0.7, 0.9, 'High', 'Same Day', 'Review account activity and transaction context'),
             (0.9, 2.0, 'Critical', 'Immediate', 'Escalate for immediate manual review'))
     AS band(lowest, beyond, risk_band, review_priority, recommended_action)
