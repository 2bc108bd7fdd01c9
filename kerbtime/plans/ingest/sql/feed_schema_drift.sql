WITH documents AS MATERIALIZED (
    SELECT * FROM feed_files WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
), members AS (
    SELECT feed, dt, file_path, regexp_replace(fullkey, '^\$\.|\[[0-9]+\]|"', '', 'g') AS key_path
    FROM documents, json_tree(body)
    WHERE fullkey <> '$'
)
SELECT feed, key_path, count(DISTINCT file_path) AS file_count,
       min(dt) AS first_dt, max(dt) AS last_dt,
       regexp_full_match(lower(key_path), concat(
           'header(\.timestamp)?|entities(\.id)?',
           '|entities\.tripupdate(\.trip(\.tripid|\.routeid)?|\.delay)?',
           '|entities\.tripupdate\.stoptimeupdates(\.stopsequence|\.stopid|\.schedule_relationship',
           '|\.(arrival|departure)(\.delay|\.time)?)?',
           '|entities\.vehicle(\.trip(\.tripid|\.routeid|\.startdate)?|\.vehicle(\.id|\.label)?',
           '|\.position(\.latitude|\.longitude|\.speed)?',
           '|\.(currentstopsequence|stopid|currentstatus|timestamp|congestion_level))?'
       )) AS known
FROM members
GROUP BY feed, key_path
