WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, ip_address FROM landed WHERE event_type = 'login' AND ip_address <> ''
),
links AS (
    SELECT DISTINCT one.user_id, other.user_id AS linked_user
    FROM logins AS one JOIN logins AS other USING (ip_address)
),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM logins
    UNION
    SELECT linked_user, origin FROM reached JOIN links USING (user_id) WHERE origin < linked_user
),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT user_id) AS group_users,
        count(DISTINCT ip_address) AS group_addresses
    FROM members JOIN logins USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_addresses FROM members JOIN sizes USING (group_id)
