select order_id, customer_id, estimated_delivery_at, delivered_to_customer_at,
       date_diff('microsecond', estimated_delivery_at, delivered_to_customer_at) / 86400000000::double as days_late
from stg_orders
where delivered_to_customer_at > estimated_delivery_at
