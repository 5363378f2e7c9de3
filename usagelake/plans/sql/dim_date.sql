WITH span AS (
    SELECT
        year(timezone('UTC', min(event_timestamp))) AS first_year,
        year(timezone('UTC', max(event_timestamp))) AS last_year
    FROM raw_events
),
days AS (
    SELECT unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY))::DATE
        AS date_value
    FROM span
)
SELECT
    strftime(date_value, '%Y%m%d')::INTEGER AS date_key, date_value, year(date_value)::INTEGER AS year,
    quarter(date_value)::INTEGER AS quarter, month(date_value)::INTEGER AS month,
    monthname(date_value) AS month_name, week(date_value)::INTEGER AS week_of_year,
    (dayofweek(date_value) + 1)::INTEGER AS day_of_week, dayname(date_value) AS day_name,
    isodow(date_value) >= 6 AS is_weekend, day(date_value) = 1 AS is_month_start,
    day(date_value + 1) = 1 AS is_month_end,
    'FY' || year(date_value) || '-Q' || quarter(date_value) AS fiscal_quarter
FROM days
