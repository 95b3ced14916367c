-- The genres, in the order of their codes.
SELECT ['action', 'comedy', 'drama', 'docu', 'sports', 'music', 'kids', 'horror', 'reality', 'news'] AS genres
