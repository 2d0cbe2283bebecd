WITH stamped AS (
    SELECT *, floor(epoch_us(arrived_at) / 1000000)::BIGINT AS created_at, contains(text, 'error') IS TRUE AS is_error,
        max(floor(epoch_us(arrived_at) / 1000000)::BIGINT) OVER () AS now
    FROM messages
), live AS (
    SELECT *, created_at + age AS t FROM stamped, range(10) ages(age) WHERE created_at + age <= now
), troubled AS (
    SELECT t, count(*) FILTER (is_error) AS errors, t - row_number() OVER (ORDER BY t) AS stretch
    FROM live GROUP BY t HAVING errors >= 3 AND 5 * errors >= count(*)
)
SELECT min(t) AS raised_at, nullif(max(t), max(now)) + 1 AS cleared_at, count(DISTINCT message_id) AS n_errors,
    max(errors) AS peak_errors, first(message_id ORDER BY arrived_at, message_id) AS first_message_id
FROM troubled JOIN live USING (t)
WHERE is_error
GROUP BY stretch
