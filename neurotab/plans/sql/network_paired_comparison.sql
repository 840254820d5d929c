WITH by_match AS (
    SELECT a.network AS network_a, b.network AS network_b, count(*) AS k,
        count(*) FILTER (a.predicted = a.label AND b.predicted != b.label) AS ahead,
        count(*) FILTER (a.predicted != a.label AND b.predicted = b.label) AS behind
    FROM judged a JOIN judged b ON a.id = b.id AND a.network < b.network
    GROUP BY network_a, network_b, a.match_id
),
centered AS (
    SELECT *, ahead - behind - k * (sum(ahead - behind) OVER pair / sum(k) OVER pair) AS surplus
    FROM by_match
    WINDOW pair AS (PARTITION BY network_a, network_b)
)
SELECT network_a, network_b, coalesce(sum(k), 0)::BIGINT AS n_rows, count(k) AS n_matches,
    coalesce(sum(ahead), 0)::BIGINT AS only_a, coalesce(sum(behind), 0)::BIGINT AS only_b,
    (only_a - only_b) / nullif(n_rows, 0) AS accuracy_gap,
    IF(n_matches > 1, sqrt(n_matches / (n_matches - 1) * sum(surplus * surplus)) / n_rows, NULL) AS standard_error,
    IF(abs(accuracy_gap) > 1.96 * standard_error, IF(accuracy_gap > 0, network_a, network_b), NULL) AS better_network
FROM (SELECT a.network AS network_a, b.network AS network_b FROM networks a JOIN networks b ON a.network < b.network)
LEFT JOIN centered USING (network_a, network_b)
GROUP BY network_a, network_b
