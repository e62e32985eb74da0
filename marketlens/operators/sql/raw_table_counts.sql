select 'market_orders' as table_name, count(*) as rows from market_orders
union all select 'customers', count(*) from customers
union all select 'order_items', count(*) from order_items
union all select 'order_payments', count(*) from order_payments
union all select 'order_reviews', count(*) from order_reviews
union all select 'products', count(*) from products
union all select 'sellers', count(*) from sellers
union all select 'geolocation', count(*) from geolocation
union all select 'product_category_name_translation', count(*) from product_category_name_translation
