with g as (
    select payment_type,
           count(*) as payments,
           count(distinct order_id) as orders,
           cast(coalesce(sum(payment_value), 0) as decimal(28, 2)) as total_value,
           sum(payment_installments)::double / count(payment_installments)::double as avg_installments
    from stg_order_payments
    group by payment_type
)
select payment_type, payments, orders, total_value, avg_installments,
       case when sum(total_value * 100) over () = 0 then null
            else cast(total_value * 100 as bigint)::double
                 / cast(sum(total_value * 100) over () as bigint)::double end as value_share
from g
