-- Opening, added, released and closing in-flight charges for every month.
WITH charges AS (
    SELECT
        charge_month AS added,
        if(
            is_settled,
            date_trunc('month', charged_at + to_days(greatest(days_to_first_transfer, 0))),
            NULL
        ) AS released,
        coalesce(round(100 * (gross_charge_amount - expected_transfer_amount)), 0) AS cents
    FROM ${charge_pnl}
    WHERE charged_at IS NOT NULL
),
moves (report_month, gained, lost, cents) AS (
    SELECT added, 1, 0, cents FROM charges
    UNION ALL
    SELECT released, 0, 1, cents FROM charges WHERE released IS NOT NULL
    UNION ALL
    SELECT
        unnest(generate_series(min(added), max(greatest(added, released)), INTERVAL 1 MONTH)),
        0, 0, 0
    FROM charges
),
months AS (
    SELECT
        report_month,
        sum(gained)::BIGINT AS added_count,
        sum(lost)::BIGINT AS released_count,
        (sum(sum(gained - lost)) OVER so_far)::BIGINT AS closing_count,
        sum(gained * cents) / 100 AS added_value,
        sum(lost * cents) / 100 AS released_value,
        sum(sum((gained - lost) * cents)) OVER so_far / 100 AS closing_value
    FROM moves
    GROUP BY report_month
    WINDOW so_far AS (ORDER BY report_month)
)
SELECT
    report_month,
    lag(closing_count, 1, 0) OVER (ORDER BY report_month) AS opening_count,
    added_count, released_count, closing_count,
    lag(closing_value, 1, 0) OVER (ORDER BY report_month) AS opening_value,
    added_value, released_value, closing_value
FROM months
