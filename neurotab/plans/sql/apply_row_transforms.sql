SELECT snapshot_id,
    list_transform(
        x, lambda v, i: CASE WHEN NOT isfinite(v) THEN NULL WHEN i NOT IN (3, 4) THEN v WHEN v >= 0 THEN ln(1 + v) END
    ) AS features,
    (2 * label - 1)::DOUBLE AS target
FROM archive
WHERE contested
