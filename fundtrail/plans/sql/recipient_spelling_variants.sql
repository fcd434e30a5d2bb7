-- DuckDB's levenshtein counts bytes, so one edit is spelled out by position instead.
WITH names AS (
    SELECT DISTINCT recipient_state_code, recipient_name AS name,
           regexp_replace(upper(replace(recipient_name, 'ß', 'SS')), '[^\p{L}\p{Nd}]', '', 'g') AS plain
    FROM award_transactions
    WHERE plain <> ''
)
SELECT a.recipient_state_code, a.name AS name_a, b.name AS name_b, (a.plain <> b.plain)::BIGINT AS edits
FROM names a
JOIN names b ON a.recipient_state_code = b.recipient_state_code AND a.name < b.name
WHERE CASE WHEN abs(length(a.plain) - length(b.plain)) > 1 THEN false
           ELSE len(list_filter(
               range(1, length(a.plain) + 2),
               lambda i: left(a.plain, i - 1) = left(b.plain, i - 1)
                     AND (a.plain[i + 1:] IN (b.plain[i:], b.plain[i + 1:]) OR a.plain[i:] = b.plain[i + 1:]))) > 0
      END
