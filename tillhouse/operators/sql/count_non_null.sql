SELECT city, count(email) AS with_email, count(signup_date) AS with_signup_date FROM kept_customers GROUP BY city
