-- The number x as a grouped whole number; halves round upward.
format('{:,}', CAST(floor(x) + if(x - floor(x) >= 0.5, 1, 0) AS BIGINT))
