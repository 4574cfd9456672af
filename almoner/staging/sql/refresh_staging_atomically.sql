-- uses: checked_donations
WITH sound AS (FROM checked_donations WHERE NOT (unknown_donor OR bad_currency OR repeated_hash)),
sizes AS (
    SELECT count(*) AS sound_donations, count(DISTINCT contact_id) AS sound_people,
        (SELECT count(*) FROM staged_donations) AS donations,
        (SELECT count(*) FROM staged_people) AS people
    FROM sound
), loads AS (SELECT *, donations = sound_donations AS all_sound FROM sizes)
SELECT 1 AS load_no, 'staged_people' AS table_name, sound_people AS offered, 0::BIGINT AS unsound,
    true AS published, sound_people AS visible
FROM loads
UNION ALL
SELECT 1, 'staged_donations', sound_donations, 0, true, sound_donations FROM loads
UNION ALL
SELECT 2, 'staged_people', people, 0, all_sound, IF(all_sound, people, sound_people) FROM loads
UNION ALL
SELECT 2, 'staged_donations', donations, donations - sound_donations, all_sound, sound_donations
FROM loads
