select cast(review_id as varchar) as value, count(*) as n_records
from stg_order_reviews
where review_id is not null
group by review_id
having count(*) > 1
