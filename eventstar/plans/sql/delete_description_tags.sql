SELECT description, regexp_replace(description, '<[^>]*>', '', 'g') AS without_tags
FROM (SELECT DISTINCT description FROM events_raw WHERE description IS NOT NULL)
