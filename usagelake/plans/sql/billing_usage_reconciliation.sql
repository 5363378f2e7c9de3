-- uses: stg_events
WITH invoices AS (
    SELECT DISTINCT ON (billing_id) *
    FROM raw_billing
    WHERE billing_id IS NOT NULL
    ORDER BY
        billing_id, _ingest_timestamp DESC, user_id DESC NULLS LAST, subscription_id DESC NULLS LAST,
        amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST,
        billing_period_start DESC NULLS LAST, billing_period_end DESC NULLS LAST, created_at DESC NULLS LAST
),
billed AS (
    SELECT
        user_id, date_trunc('month', billing_period_start)::DATE AS month_start,
        count(*) AS invoices, sum(amount) AS amount
    FROM invoices
    WHERE user_id IS NOT NULL AND amount IS NOT NULL AND billing_period_start IS NOT NULL
        AND upper(trim(currency, ' ')) = 'USD' AND lower(trim(status, ' ')) IS DISTINCT FROM 'void'
    GROUP BY ALL
),
used AS (
    SELECT user_id, date_trunc('month', event_date)::DATE AS month_start, count(*) AS events, sum(cost_usd) AS cost
    FROM stg_events
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id, month_start,
    coalesce(invoices, 0) AS invoice_count, coalesce(amount, 0)::DECIMAL(28, 6) AS billed_usd,
    coalesce(events, 0) AS event_count, coalesce(cost, 0)::DECIMAL(28, 6) AS usage_usd,
    (billed_usd - usage_usd)::DECIMAL(28, 6) AS difference_usd
FROM billed
FULL JOIN used USING (user_id, month_start)
