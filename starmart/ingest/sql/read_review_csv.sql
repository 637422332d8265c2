WITH cells AS (
    SELECT *, name IN ('review_creation_date', 'review_answer_timestamp') AS is_time
    FROM csv_cells WHERE feed_name = 'order_reviews'
), problems AS (
    SELECT record_id,
           CASE WHEN bool_or(NOT is_time AND name NOT IN ('review_id', 'order_id', 'review_score',
                                                          'review_comment_title', 'review_comment_message'))
                THEN 'unknown_column'
                WHEN bool_or(name IS NULL) THEN 'extra_fields'
                WHEN bool_or(is_time AND as_text IS NOT NULL AND as_time IS NULL) THEN 'bad_value' END AS problem
    FROM cells GROUP BY record_id
)
SELECT p.record_id, problem,
       max(as_text) FILTER (name = 'review_id') AS review_id,
       max(as_text) FILTER (name = 'order_id') AS order_id,
       max(as_text) FILTER (name = 'review_score') AS review_score,
       max(as_text) FILTER (name = 'review_comment_title') AS review_comment_title,
       max(as_text) FILTER (name = 'review_comment_message') AS review_comment_message,
       max(as_time) FILTER (name = 'review_creation_date') AS review_creation_date,
       max(as_time) FILTER (name = 'review_answer_timestamp') AS review_answer_timestamp
FROM problems p LEFT JOIN cells c ON c.record_id = p.record_id AND problem IS NULL
GROUP BY p.record_id, problem
