-- Expression: the two-sided tail of Student's t for the columns t and df, 0 below 1e-6.
-- It is an incomplete beta function, evaluated by its continued fraction from the far end.
WITH sides AS (
    SELECT t * t > 3 AS far,
           if(far, df, t * t) / (df + t * t) AS x,
           if(far, df / 2, 0.5) AS a,
           if(far, 0.5, df / 2) AS b
), beta AS (
    SELECT far,
           pow(x, a) * pow(1 - x, b) * exp(lgamma(a + b) - lgamma(a) - lgamma(b)) / a / list_reduce(
               list_transform(
                   range(300, 0, -1),
                   lambda j: x / ((a + j - 1) * (a + j)) * if(
                       j % 2 = 0, (j // 2) * (b - j // 2), -(a + j // 2) * (a + b + j // 2)
                   )
               ),
               lambda rest, term: 1 + term / rest,
               CAST(1 AS DOUBLE)
           ) AS part
    FROM sides
)
SELECT CASE WHEN NOT far THEN 1 - part WHEN part < 1e-6 THEN 0 ELSE part END FROM beta
