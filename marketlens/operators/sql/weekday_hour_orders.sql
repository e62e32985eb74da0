select cast(isodow(ordered_at) as integer) as weekday,
       cast(hour(ordered_at) as integer) as hour,
       count(*) as orders
from stg_orders
where ordered_at is not null
group by 1, 2
