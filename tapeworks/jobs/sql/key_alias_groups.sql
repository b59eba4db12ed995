WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([msg_key, symbol]) AS name, unnest([symbol, msg_key]) AS other
    FROM trades
    WHERE msg_key <> symbol AND msg_key <> '' AND symbol <> ''
),
reached AS (
    SELECT name, name AS other FROM links
    UNION
    SELECT r.name, l.other FROM reached r JOIN links l ON l.name = r.other
)
SELECT name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY name
