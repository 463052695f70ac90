SELECT page_id,
       trim(regexp_replace(
         replace(replace(replace(replace(replace(
           regexp_replace(html, '<[^>]+>', ' ', 'g'),
           '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
         '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS text_clean
FROM pages
