-- Listed symbols without any quote row.
SELECT l.Share, l.company FROM share_list l
WHERE NOT EXISTS (SELECT 1 FROM share_quotes q WHERE q.Share = l.Share)
