select review_score,
       count(*) as reviews,
       count(case when regexp_matches(comment_title, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') then 1 end) as with_title,
       count(case when regexp_matches(comment_message, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') then 1 end) as with_message,
       sum(case when regexp_matches(comment_message, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') then length(comment_message) end)::double
           / count(case when regexp_matches(comment_message, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') then 1 end)::double as avg_message_chars
from stg_order_reviews
group by review_score
