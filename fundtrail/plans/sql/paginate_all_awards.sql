SELECT position, (position - 1) // 25 + 1 AS page_number, (position - 1) % 25 + 1 AS row_on_page,
       award_id_fain, recipient_name, unspent::DOUBLE AS unspent
FROM (SELECT *, row_number() OVER (ORDER BY unspent DESC, award_id_fain NULLS LAST) AS position FROM {{_rollup}})
