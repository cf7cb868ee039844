-- uses: date_spine
SELECT replace(rate_date::VARCHAR, '-', '')::INTEGER AS date_key, rate_date AS date_actual,
       unnest(date_part(['year', 'quarter', 'month'], rate_date)),
       monthname(rate_date) AS month_name,
       isodow(rate_date) % 7 AS day_of_week, dayname(rate_date) AS day_name,
       isodow(rate_date) >= 6 AS is_weekend, date_key // 100 AS year_month_key
FROM date_spine
