SELECT DATE '2016-01-01' + range::INTEGER AS date_key,
       year(date_key)::INTEGER AS year,
       month(date_key)::INTEGER AS month,
       day(date_key)::INTEGER AS day,
       strftime(date_key, '%a') AS day_of_week
FROM range(1200)
