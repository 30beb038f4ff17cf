-- The numbers of gifts that each frequency category covers.
FROM (VALUES
    (0, 0, 'Never Donated'),
    (1, 1, 'One-Time Donor'),
    (2, 5, 'Occasional Donor'),
    (6, 12, 'Regular Donor'),
    (13, 9223372036854775807, 'Major Donor')
) AS categories(low, high, label)
