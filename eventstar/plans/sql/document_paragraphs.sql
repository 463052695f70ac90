SELECT doc_id,
       CASE WHEN text IS NOT NULL
            THEN array_to_string(list_filter(pieces, lambda x, i: list_position(pieces, x) = i), '¶') END AS paragraphs
FROM (SELECT doc_id, text,
             list_filter(list_transform(string_split_regex(text, '\n+'), lambda x: trim(x, ' ')),
                         lambda x: length(x) > 0) AS pieces
      FROM documents)
