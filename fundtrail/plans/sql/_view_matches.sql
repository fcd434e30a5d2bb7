-- The awards that each saved view keeps, numbered in the view's order.
WITH matches AS (
    SELECT v.view_id, v.page_style, v.page_number, v.page_size, v.sort_descending, a.*,
           lower(coalesce(CASE v.sort_column
               WHEN 'recipient_name' THEN a.recipient_name
               WHEN 'recipient_city_name' THEN a.recipient_city_name
               WHEN 'recipient_state_code' THEN a.recipient_state_code
               WHEN 'award_id_fain' THEN a.award_id_fain
               WHEN 'fiscal_years' THEN a.fiscal_years
           END, '0')) AS sort_text,
           CASE
               WHEN v.sort_column IN ('recipient_name', 'recipient_city_name', 'recipient_state_code',
                                      'award_id_fain', 'fiscal_years') THEN NULL
               WHEN v.sort_column = 'obligations' THEN a.obligations::DECIMAL(38, 6)
               WHEN v.sort_column = 'outlays' THEN a.outlays::DECIMAL(38, 6)
               WHEN v.sort_column = 'outlay_rate' THEN a.outlay_rate::DECIMAL(38, 6)
               ELSE a.unspent::DECIMAL(38, 6)
           END AS sort_number
    FROM explorer_views v
    JOIN {{_listing}} a
      ON (coalesce(len(v.states), 0) = 0 OR list_contains(v.states, a.recipient_state_code))
     AND (coalesce(len(v.fiscal_years), 0) = 0 OR list_has_any(v.fiscal_years, a.years))
     AND CASE v.page_style
         WHEN 'basic' THEN
             CASE v.spend_status WHEN 'unspent' THEN a.unspent > 0 WHEN 'fullyspent' THEN a.unspent <= 0 ELSE true END
             AND (coalesce(v.search_text, '') = ''
                  OR contains(lower(a.recipient_name), lower(v.search_text))
                  OR contains(lower(a.recipient_city_name), lower(v.search_text))
                  OR contains(lower(a.award_id_fain), lower(v.search_text)))
         WHEN 'grid' THEN
             len(list_filter(regexp_extract_all(lower(coalesce(v.search_text, '')), '"[^"]+"|[^ ]+'),
                             lambda term: NOT contains(a.row_text, replace(term, '"', '')))) = 0
     END
)
SELECT *,
       row_number() OVER (
           PARTITION BY view_id
           ORDER BY if(sort_descending, sort_text, NULL) DESC, if(sort_descending, sort_number, NULL) DESC,
                    sort_text, sort_number, award_id_fain NULLS LAST
       ) AS position
FROM matches
