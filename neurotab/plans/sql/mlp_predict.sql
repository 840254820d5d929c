SELECT snapshot_id, p AS probability, predicted
FROM round_snapshots
LEFT JOIN (SELECT snapshot_id, p, predicted FROM scored WHERE network = 'h64_momentum') USING (snapshot_id)
