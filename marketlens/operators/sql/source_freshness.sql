with s as (
    select 'market_orders' as source, count(*) as rows,
           max(cast(order_purchase_timestamp as timestamp)) as latest_at
    from market_orders
    union all
    select 'order_reviews', count(*), max(cast(review_answer_timestamp as timestamp))
    from order_reviews
)
select source, rows, latest_at,
       date_diff('microsecond', latest_at, timestamp '2018-10-18 00:00:00') / 3600000000::double as age_hours,
       case when latest_at is null
                 or date_diff('microsecond', latest_at, timestamp '2018-10-18 00:00:00') / 3600000000::double > 48 then 'error'
            when date_diff('microsecond', latest_at, timestamp '2018-10-18 00:00:00') / 3600000000::double > 24 then 'warn'
            else 'pass' end as status
from s
