-- The board of the fastest-rising rows.
SELECT * EXCLUDE (board, place) FROM {{priced_boards}} WHERE board = 'trending'
