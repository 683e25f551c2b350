-- Engagement signals forced into their valid ranges.
SELECT
    customer_id,
    if(tickets < 0, 0, tickets) AS support_tickets_last_90d,
    if(logins < 0, 0, logins) AS app_logins_last_30d,
    CASE WHEN opens < 0 THEN 0 WHEN opens > 1 THEN 1 ELSE opens END AS email_open_rate,
    CASE WHEN csat < 1 THEN 1 WHEN csat > 5 THEN 5 ELSE csat END AS avg_support_csat,
    if(tickets < 0, 1, 0) + if(logins < 0, 1, 0)
        + if(opens NOT BETWEEN 0 AND 1, 1, 0) + if(csat NOT BETWEEN 1 AND 5, 1, 0) AS clamped
FROM (
    SELECT
        customer_id,
        support_tickets_last_90d AS tickets,
        app_logins_last_30d AS logins,
        email_open_rate AS opens,
        avg_support_csat AS csat
    FROM engagement
)
