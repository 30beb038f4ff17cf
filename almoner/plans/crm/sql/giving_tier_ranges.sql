-- The amounts, to the cent, that each giving tier covers.
FROM (VALUES
    (-9999999999999999.99, -0.01, 'Under $100'),
    (0, 0, 'Non-Donor'),
    (0.01, 99.99, 'Under $100'),
    (100, 499.99, '$100 - $499'),
    (500, 999.99, '$500 - $999'),
    (1000, 4999.99, '$1,000 - $4,999'),
    (5000, 9999.99, '$5,000 - $9,999'),
    (10000, 9999999999999999.99, '$10,000+')
) AS tiers(low, high, label)
