select cast(order_status as varchar) as value, count(*) as n_records
from stg_orders
where order_status is not null
  and order_status not in ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
group by order_status
