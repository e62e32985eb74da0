with points as (
    select distinct zip_code, latitude, longitude from stg_geolocation
),
inside as (
    select zip_code, latitude, longitude,
           latitude between -34 and 6 and longitude between -74 and -34 as usable
    from points
)
select zip_code,
       count(case when usable then 1 end) as points,
       sum(case when usable then latitude end)::double / nullif(count(case when usable then 1 end), 0)::double as latitude,
       sum(case when usable then longitude end)::double / nullif(count(case when usable then 1 end), 0)::double as longitude
from inside
group by zip_code
