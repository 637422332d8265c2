SELECT delivery, review_score,
       count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY delivery) AS score_share,
       avg(has_comment::INT) AS comment_share,
       median(response_time_hours) AS median_response_hours
FROM (SELECT *, CASE WHEN order_id IN (SELECT order_id FROM stg_orders WHERE was_late) THEN 'late'
                     WHEN order_id IN (SELECT order_id FROM stg_orders WHERE NOT was_late) THEN 'on_time'
                     ELSE 'unknown' END AS delivery
      FROM fact_reviews)
GROUP BY delivery, review_score
