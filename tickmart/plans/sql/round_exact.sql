-- round_exact(x, n): round half away from zero to n decimals, decided on the exact binary
-- value of the double (printf prints its exact expansion; DECIMAL rounds half away).
CREATE OR REPLACE TEMP MACRO round_exact(x, n) AS
    CASE WHEN x < 0 THEN -1 ELSE 1 END * CAST(round(CAST(printf('%.25f', abs(x)) AS DECIMAL(38, 25)), n) AS DOUBLE)
