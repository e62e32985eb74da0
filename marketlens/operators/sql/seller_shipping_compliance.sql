select i.seller_id,
       count(*) as handed_items,
       count(case when o.delivered_to_carrier_at > i.shipping_limit_at then 1 end) as late_items,
       count(case when o.delivered_to_carrier_at > i.shipping_limit_at then 1 end)::double / count(*)::double as late_share
from stg_order_items i
join stg_orders o on i.order_id = o.order_id
where i.shipping_limit_at is not null and o.delivered_to_carrier_at is not null
group by i.seller_id
