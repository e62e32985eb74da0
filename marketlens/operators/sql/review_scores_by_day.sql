select cast(created_at as date) as review_date, review_score, count(*) as reviews
from stg_order_reviews
group by 1, 2
