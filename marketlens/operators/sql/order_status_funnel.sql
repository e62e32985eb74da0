with g as (
    select cast(date_trunc('month', ordered_at) as timestamp) as order_month, order_status, count(*) as orders
    from stg_orders
    where ordered_at is not null
    group by 1, 2
)
select order_month, order_status, orders,
       orders::double / (sum(orders) over (partition by order_month))::double as month_share
from g
