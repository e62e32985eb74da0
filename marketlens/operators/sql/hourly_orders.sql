select date_trunc('hour', ordered_at) as order_hour,
       count(*) as orders,
       count(case when order_status = 'canceled' then 1 end) as canceled
from stg_orders
where ordered_at is not null
group by 1
