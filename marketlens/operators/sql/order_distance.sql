with pairs as (
    select distinct i.order_id, i.seller_id
    from stg_order_items i
    where i.order_id in (select order_id from stg_orders)
),
located as (
    select p.order_id, p.seller_id,
           c.zip_code as customer_zip, c.state as customer_state,
           s.zip_code as seller_zip, s.state as seller_state
    from pairs p
    join stg_orders o on p.order_id = o.order_id
    left join stg_customers c on o.customer_id = c.customer_id
    left join stg_sellers s on p.seller_id = s.seller_id
)
select l.order_id, l.seller_id, l.customer_zip, l.customer_state, l.seller_zip, l.seller_state,
       case when sz.latitude is not null and cz.latitude is not null then 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(sz.latitude - cz.latitude) / 2), 2)
           + cos(radians(cz.latitude)) * cos(radians(sz.latitude)) * pow(sin(radians(sz.longitude - cz.longitude) / 2), 2)
       ))) end as distance_km
from located l
left join zip_centroids cz on l.customer_zip = cz.zip_code
left join zip_centroids sz on l.seller_zip = sz.zip_code
