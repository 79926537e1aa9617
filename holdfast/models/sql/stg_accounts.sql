SELECT * RENAME (seats AS number_of_seats) FROM accounts
