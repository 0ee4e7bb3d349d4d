WITH RECURSIVE links AS MATERIALIZED (
    FROM (SELECT DISTINCT uid, mid FROM startup_log WHERE uid IS NOT NULL AND mid <> '')
    QUALIFY count(*) OVER (PARTITION BY mid) <= 20
), reached AS (
    SELECT DISTINCT uid, uid AS origin FROM startup_log WHERE uid IS NOT NULL
    UNION
    SELECT b.uid, r.origin FROM reached r JOIN links a ON a.uid = r.uid JOIN links b ON b.mid = a.mid
    WHERE r.origin < b.uid
), members AS (
    SELECT uid, min(origin) AS group_id FROM reached GROUP BY uid
), sizes AS (
    SELECT group_id, count(DISTINCT uid) AS group_users, count(DISTINCT mid) AS group_devices
    FROM members LEFT JOIN links USING (uid) GROUP BY group_id
)
SELECT uid, group_id, group_users, group_devices FROM members JOIN sizes USING (group_id)
