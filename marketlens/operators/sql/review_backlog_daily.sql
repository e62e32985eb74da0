with events as (
    select review_score, cast(created_at as date) as day, 1 as o, 0 as c
    from stg_order_reviews where created_at is not null
    union all
    select review_score, cast(answered_at as date), 0, 1
    from stg_order_reviews where created_at is not null and answered_at is not null
),
daily as (
    select review_score, day, cast(sum(o) as bigint) as opened, cast(sum(c) as bigint) as answered
    from events group by 1, 2
)
select review_score, day, opened, answered,
       cast(sum(opened - answered) over (partition by review_score order by day
                                         rows between unbounded preceding and current row) as bigint) as backlog
from daily
