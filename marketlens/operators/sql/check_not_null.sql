select * from stg_products where category_name is null
