WITH RECURSIVE holdings AS (
    SELECT recipient_name, award_id_fain, sum(federal_action_obligation) AS net
    FROM award_transactions
    WHERE recipient_name IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.recipient_name AS name, b.recipient_name AS other
    FROM holdings a
    JOIN holdings b USING (award_id_fain)
),
reached (recipient_name, name) AS (
    SELECT recipient_name, recipient_name FROM holdings
    UNION
    SELECT recipient_name, other FROM reached JOIN links USING (name)
),
members AS (SELECT recipient_name, min(name) AS group_name, count(*) AS group_size FROM reached GROUP BY ALL),
nets AS (
    SELECT group_name, coalesce(sum(net), 0)::DOUBLE AS group_net
    FROM holdings
    JOIN members USING (recipient_name)
    GROUP BY group_name
)
SELECT recipient_name, group_name, group_size, group_net FROM members JOIN nets USING (group_name)
