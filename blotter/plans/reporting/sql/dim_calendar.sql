-- Every day of the years that the model's crimes span.
-- uses: refresh_report_model
SELECT day::DATE AS calendar_date, year(day)::INT AS calendar_year,
    quarter(day)::INT AS calendar_quarter, month(day)::INT AS calendar_month
FROM (
    SELECT unnest(generate_series(
        make_date(year(min(report_date)), 1, 1), make_date(year(max(report_date)), 12, 31),
        INTERVAL 1 DAY
    )) AS day
    FROM refresh_report_model
)
