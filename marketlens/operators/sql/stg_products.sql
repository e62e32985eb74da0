select
    product_id,
    product_category_name as category_name,
    cast(product_name_length as integer) as name_length,
    cast(product_description_length as integer) as description_length,
    cast(product_photos_qty as integer) as photos_qty,
    cast(product_weight_g as decimal(18, 4)) as weight_g,
    cast(product_length_cm as decimal(18, 4)) as length_cm,
    cast(product_height_cm as decimal(18, 4)) as height_cm,
    cast(product_width_cm as decimal(18, 4)) as width_cm
from products
