-- Each call of a game with the call after the server wins and loses the point; null ends the game.
SELECT * FROM (VALUES
    ('0-0', '15-0', '0-15'), ('0-15', '15-15', '0-30'), ('0-30', '15-30', '0-40'), ('0-40', '15-40', NULL),
    ('15-0', '30-0', '15-15'), ('15-15', '30-15', '15-30'), ('15-30', '30-30', '15-40'), ('15-40', '30-40', NULL),
    ('30-0', '40-0', '30-15'), ('30-15', '40-15', '30-30'), ('30-30', '40-30', '30-40'), ('30-40', '40-40', NULL),
    ('40-0', NULL, '40-15'), ('40-15', NULL, '40-30'), ('40-30', NULL, '40-40'),
    ('40-40', 'AD-40', '40-AD'), ('AD-40', NULL, '40-40'), ('40-AD', '40-40', NULL)
) AS calls(pts, after_win, after_loss)
