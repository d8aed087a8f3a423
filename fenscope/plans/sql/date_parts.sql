SELECT row_id, year(visit_date)::INT AS visit_year, month(visit_date)::INT AS visit_month,
       day(visit_date)::INT AS visit_day
FROM {visited}
