select review_score,
       count(*) as reviews,
       count(date_diff('microsecond', created_at, answered_at)) as answered,
       sum(date_diff('microsecond', created_at, answered_at))::double
           / (count(date_diff('microsecond', created_at, answered_at))::double * 3600000000) as avg_response_hours,
       max(date_diff('microsecond', created_at, answered_at)) / 3600000000::double as max_response_hours
from stg_order_reviews
group by review_score
