-- The moment that the queries look back from.
SELECT TIMESTAMPTZ '2026-03-15 18:00:00+00'
