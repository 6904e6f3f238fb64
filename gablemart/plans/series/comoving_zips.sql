-- uses: monthly_values
WITH candidates AS (
    SELECT own.zip, peer.zip AS peer_zip, count(*)::INT AS month_count,
           corr(own.growth, peer.growth) AS correlation
    FROM monthly_values AS own
    JOIN monthly_values AS peer USING (metro, month_no)
    WHERE own.zip <> peer.zip AND own.growth IS NOT NULL AND peer.growth IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(own.growth) < max(own.growth)
       AND min(peer.growth) < max(peer.growth)
)
SELECT zip,
       (row_number() OVER (PARTITION BY zip ORDER BY round(correlation, 9) DESC, peer_zip))::INT
           AS rank_no,
       peer_zip, month_count, correlation
FROM candidates
QUALIFY rank_no <= 3
