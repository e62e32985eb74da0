with refs as (
    select 'market_orders' as child_table, 'customer_id' as child_column, 'customers' as parent_table,
           'customer_id' as parent_column, c.customer_id as k
    from market_orders c
    where c.customer_id is not null and c.customer_id not in (select customer_id from customers where customer_id is not null)
    union all
    select 'order_items', 'order_id', 'market_orders', 'order_id', c.order_id
    from order_items c
    where c.order_id is not null and c.order_id not in (select order_id from market_orders where order_id is not null)
    union all
    select 'order_payments', 'order_id', 'market_orders', 'order_id', c.order_id
    from order_payments c
    where c.order_id is not null and c.order_id not in (select order_id from market_orders where order_id is not null)
    union all
    select 'order_reviews', 'order_id', 'market_orders', 'order_id', c.order_id
    from order_reviews c
    where c.order_id is not null and c.order_id not in (select order_id from market_orders where order_id is not null)
    union all
    select 'order_items', 'product_id', 'products', 'product_id', c.product_id
    from order_items c
    where c.product_id is not null and c.product_id not in (select product_id from products where product_id is not null)
    union all
    select 'order_items', 'seller_id', 'sellers', 'seller_id', c.seller_id
    from order_items c
    where c.seller_id is not null and c.seller_id not in (select seller_id from sellers where seller_id is not null)
),
declared as (
    select * from (values
        ('market_orders', 'customer_id', 'customers', 'customer_id'),
        ('order_items', 'order_id', 'market_orders', 'order_id'),
        ('order_payments', 'order_id', 'market_orders', 'order_id'),
        ('order_reviews', 'order_id', 'market_orders', 'order_id'),
        ('order_items', 'product_id', 'products', 'product_id'),
        ('order_items', 'seller_id', 'sellers', 'seller_id')
    ) as t(child_table, child_column, parent_table, parent_column)
)
select d.child_table, d.child_column, d.parent_table, d.parent_column,
       count(r.k) as orphan_rows, count(distinct r.k) as orphan_values
from declared d
left join refs r using (child_table, child_column, parent_table, parent_column)
group by all
