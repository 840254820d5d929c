SELECT message_id, match_id, round_no, p AS probability, predicted
FROM feed LEFT JOIN (SELECT message_id, p, predicted FROM scored WHERE network = 'h64_momentum') USING (message_id)
