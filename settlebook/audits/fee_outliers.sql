-- The charges whose fee rate has a modified z-score above 3.5 within their size band.
WITH rates AS (
    SELECT
        charge_id,
        CASE WHEN charge_amount < 50 THEN 'small' WHEN charge_amount < 200 THEN 'medium'
            ELSE 'large' END AS size_band,
        sum(cents) / round(100 * charge_amount) AS fee_rate
    FROM ${distinct_charges}
    JOIN ${distinct_events} USING (charge_id)
    WHERE event_subtype = 'processing_fee' AND charge_amount > 0
    GROUP BY charge_id, charge_amount
    HAVING fee_rate > 0
),
centred AS (SELECT *, median(fee_rate) OVER (PARTITION BY size_band) AS median_rate FROM rates),
spreads AS (SELECT size_band, median(abs(fee_rate - median_rate)) AS spread FROM centred GROUP BY 1)
SELECT centred.*, 0.6745 * (fee_rate - median_rate) / spread AS robust_z
FROM centred
JOIN spreads USING (size_band)
WHERE spread >= 0.000001 AND robust_z > 3.5
