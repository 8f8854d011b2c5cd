-- uses: product_compositions
SELECT composition, count(*) AS n_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows, count(*) OVER () AS n_compositions
FROM product_compositions
GROUP BY composition
