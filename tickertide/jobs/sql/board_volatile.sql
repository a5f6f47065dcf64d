-- The board of the most variable rows.
SELECT * EXCLUDE (board, place) FROM {{priced_boards}} WHERE board = 'volatile'
