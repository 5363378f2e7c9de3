SELECT DISTINCT * REPLACE (
    replace(subscription_id, ' ', '') AS subscription_id,
    round(amount, 2)::DECIMAL(18, 2) AS amount,
    upper(trim(currency, ' ')) AS currency,
    coalesce(lower(trim(status, ' ')), 'unknown') AS status
)
FROM raw_billing
WHERE billing_id IS NOT NULL
