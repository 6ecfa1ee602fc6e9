-- The charge mart, numbered in order of charge time.
SELECT row_number() OVER (ORDER BY charged_at NULLS LAST, charge_id) AS row_no, *
FROM ${charge_pnl}
