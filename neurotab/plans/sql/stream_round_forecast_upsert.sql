SELECT match_id, round_no, count(*) AS n_messages, last(id ORDER BY captured_at, id) AS last_message_id,
    last(p ORDER BY captured_at, id) AS probability, min(p) AS min_probability, max(p) AS max_probability
FROM scored
WHERE origin = 'feed' AND network = 'h64_momentum' AND captured_at IS NOT NULL
GROUP BY ALL
