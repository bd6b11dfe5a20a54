"""DuckDB statements of what the queries return, wherever SQL can say it. The tests compare the two."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

# The lengths are those of the marks around a turn. Escaping adds one character per control string.
FORMATTED_CHATS_SQL = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), turns AS (
    SELECT *, row_number() OVER in_order AS place, coalesce(lag(role) OVER in_order, 'start') || '>' || role AS step,
           CASE WHEN role = 'assistant' THEN text ELSE '' END AS learned,
           CASE role WHEN 'system' THEN 14 WHEN 'user' THEN 16 WHEN 'assistant' THEN 8 ELSE 21 + length(role) END
               + len(regexp_extract_all(text, '<\\*/?s>|\[\\*(/?(SYS|INST|ROLE)|END)\]')) AS added
    FROM filled
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id::BIGINT AS conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(length(learned))::BIGINT AS loss_chars, sha256(string_agg(learned, '' ORDER BY place)) AS loss_sha256,
       sum(length(text) + added)::BIGINT AS formatted_chars,
       count(*) FILTER (WHERE step NOT IN ('start>system', 'start>user', 'system>user', 'user>assistant',
           'assistant>user', 'assistant>tool', 'tool>assistant', 'tool>tool')) AS n_out_of_order,
       arg_max(role, place) = 'assistant' AS is_complete
FROM turns
GROUP BY conv_id"""
