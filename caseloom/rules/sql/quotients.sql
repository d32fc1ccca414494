-- The rows of `fractions` with `result`, their quotient to six decimals, worked out in whole numbers.
SELECT *,
       CASE WHEN above IS NULL THEN NULL WHEN below = 0 THEN 0
            ELSE sign(above) * sign(below) * ((2000000 * abs(above) + abs(below)) // (2 * abs(below)))
       END::DECIMAL(30, 0) * 0.000001 AS result
FROM (
    SELECT *, (numerator::DECIMAL(30, 6) * 1000000)::HUGEINT AS above,
              (denominator::DECIMAL(30, 6) * 1000000)::HUGEINT AS below
    FROM fractions
)
