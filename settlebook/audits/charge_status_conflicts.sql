WITH moved AS (
    SELECT charge_id, charge_status, charge_amount, round(100 * charge_amount) AS payable,
        coalesce(sum(round(100 * amount)) FILTER (event_subtype = 'charge'), 0) AS captured,
        coalesce(sum(round(100 * amount)) FILTER (event_subtype = 'connect_transfer'), 0) AS sent,
        coalesce(sum(round(100 * amount)) FILTER (event_subtype = 'refund'), 0) AS refunded,
        count(*) FILTER (event_subtype = 'dispute_fee') AS dispute_fees
    FROM ${merge_charge_changes} LEFT JOIN ${upsert_activity} USING (charge_id)
    GROUP BY ALL
)
SELECT charge_id, charge_status, charge_amount, captured / 100 AS captured_amount,
    sent / 100 AS transferred_amount, refunded / 100 AS refunded_amount,
    CASE
        WHEN charge_status IN ('failed', 'pending') AND (captured <> 0 OR sent <> 0 OR refunded <> 0)
            THEN 'unpaid_with_money'
        WHEN payable > 0 AND refunded > payable THEN 'over_refunded'
        WHEN payable > 0 AND refunded = payable AND charge_status = 'succeeded'
            THEN 'refund_not_marked'
        WHEN payable > 0 AND refunded < payable AND charge_status = 'refunded' THEN 'refund_missing'
        WHEN charge_status = 'disputed' AND dispute_fees = 0 THEN 'dispute_fee_missing'
    END AS conflict
FROM moved
WHERE conflict IS NOT NULL
