select
    geolocation_zip_code_prefix as zip_code,
    cast(geolocation_lat as decimal(18, 15)) as latitude,
    cast(geolocation_lng as decimal(18, 15)) as longitude,
    geolocation_city as city,
    geolocation_state as state
from geolocation
