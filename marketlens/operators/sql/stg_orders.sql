select
    order_id,
    customer_id,
    order_status,
    cast(order_purchase_timestamp as timestamp) as ordered_at,
    cast(order_approved_at as timestamp) as approved_at,
    cast(order_delivered_carrier_date as timestamp) as delivered_to_carrier_at,
    cast(order_delivered_customer_date as timestamp) as delivered_to_customer_at,
    cast(order_estimated_delivery_date as timestamp) as estimated_delivery_at
from market_orders
