SELECT unnest(generate_series(DATE '2023-08-01', DATE '2023-10-31', INTERVAL 1 DAY))::date AS date
