SELECT description,
       array_to_string(list_filter(pieces, lambda x, i: list_position(pieces, x) = i), '¶') AS paragraphs
FROM (SELECT description,
             list_filter(list_transform(string_split_regex(description, '\n+'), lambda x: trim(x, ' ')),
                         lambda x: length(x) > 0) AS pieces
      FROM (SELECT DISTINCT description FROM events_raw WHERE description IS NOT NULL))
