-- What a load would make of the lines of each archived file.
WITH headers (feed, header) AS (
    VALUES
        ('charges', 'charge_id,platform_customer_id,tenant_customer_id,charge_amount,'
            || 'charge_status,created_at,journalentry_id,expected_transfer_amount'),
        ('activity', 'balance_transaction_id,charge_id,event_at,event_type,event_subtype,amount,'
            || 'flow_direction,currency,amount_original_currency'),
        ('journal', 'journalentry_id,charge_id,dbtenant_id,addon_type')
)
SELECT
    feed,
    file_name,
    bool_or(line_no = 1 AND replace(line, '"', '') = header) AS has_declared_header,
    count(*) AS line_count,
    count(*) FILTER (line_no <> 1 AND line = '') AS empty_count,
    count(*) FILTER (fields IS NOT NULL AND reason IS NULL) AS accepted_count,
    count(reason) AS rejected_count
FROM export_lines
JOIN headers USING (feed)
LEFT JOIN (SELECT line_id, fields, reason FROM ${parsed_lines}) USING (line_id)
GROUP BY ALL
