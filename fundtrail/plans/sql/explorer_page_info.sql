WITH matched AS (SELECT view_id, count(*) AS matches FROM {{_view_matches}} GROUP BY view_id),
     shown AS (SELECT view_id, min(position) AS first_row, max(position) AS last_row FROM {{_view_pages}} GROUP BY ALL)
SELECT view_id,
       coalesce(matches, 0) AS total_records,
       CASE WHEN page_size >= 1 THEN ceil(total_records / page_size)
            WHEN page_size = -1 AND page_style = 'grid' THEN sign(total_records)
            ELSE 0 END::BIGINT AS total_pages,
       coalesce(first_row, 0) AS showing_start,
       coalesce(last_row, 0) AS showing_end
FROM explorer_views
LEFT JOIN matched USING (view_id)
LEFT JOIN shown USING (view_id)
WHERE page_style IN ('basic', 'grid')
