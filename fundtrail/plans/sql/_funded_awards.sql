SELECT * FROM {{_award_totals}} WHERE cohort IS NOT NULL
