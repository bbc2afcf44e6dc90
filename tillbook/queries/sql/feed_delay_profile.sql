WITH messages AS {keyed_messages},
counts AS (
    SELECT
        hours AS look_back_hours,
        (
            SELECT count(*) FROM messages WHERE arrived_at <= ordered_at + to_hours(hours)
        ) AS caught_messages,
        (SELECT count(*) FROM messages) AS all_messages
    FROM (SELECT unnest([1, 6, 24, 72, 168, 720, 4392]) AS hours)
)
SELECT
    look_back_hours,
    caught_messages,
    all_messages - caught_messages AS missed_messages,
    caught_messages / nullif(all_messages, 0) AS caught_share
FROM counts
