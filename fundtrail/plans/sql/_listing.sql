-- The award browser's table with its formatted columns.
SELECT *,
       if(obligations < 0, '-$', '$') || format('{:,}', round(abs(obligations))::BIGINT) AS obligated,
       if(outlays < 0, '-$', '$') || format('{:,}', round(abs(outlays))::BIGINT) AS outlayed,
       if(unspent < 0, '-$', '$') || format('{:,}', round(abs(unspent))::BIGINT) AS unspent_text,
       (abs(outlays) * 200000 + obligations * 100)::HUGEINT // nullif((obligations * 200)::HUGEINT, 0) AS tenths,
       if(obligations > 0, concat(if(outlays < 0, '-', ''), tenths // 10, '.', tenths % 10, '%'), '0.0%')
           AS outlay_percent,
       lower(concat(recipient_name, '  ', recipient_city_name, '  ', recipient_state_code, '  ', award_id_fain, '  ',
                    obligated, '  ', outlayed, '  ', unspent_text, '  ', outlay_percent, '  ', fiscal_years))
           AS row_text
FROM {{_rollup}}
