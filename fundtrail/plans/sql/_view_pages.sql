SELECT *
FROM {{_view_matches}}
WHERE (page_style = 'grid' AND page_size = -1)
   OR (page_size >= 1 AND position > (page_number - 1)::BIGINT * page_size
                      AND position <= page_number::BIGINT * page_size)
