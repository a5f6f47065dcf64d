-- The board of the fastest-falling rows.
SELECT * EXCLUDE (board, place) FROM {{priced_boards}} WHERE board = 'decreasing'
