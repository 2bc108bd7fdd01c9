-- Each raw file with its parsed snapshot, null if the body is not one JSON object.
-- Members of the wrong type are not detected here; hand-made tests cover those.
WITH lowered AS (
    SELECT *,
           array_to_string(list_transform(
               regexp_extract_all(body, '"(?:[^"\\]|\\.)*"\s*:?|[^"]+'),
               lambda token: if(token LIKE '"%:', lower(token), token)
           ), '') AS text
    FROM feed_files
)
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN from_json(text, '{
           "header": {"timestamp": "BIGINT"},
           "entities": [{
               "id": "VARCHAR",
               "tripupdate": {
                   "trip": {"tripid": "VARCHAR", "routeid": "VARCHAR"},
                   "delay": "BIGINT",
                   "stoptimeupdates": [{
                       "stopsequence": "BIGINT", "stopid": "VARCHAR",
                       "arrival": {"delay": "BIGINT", "time": "BIGINT"},
                       "departure": {"delay": "BIGINT", "time": "BIGINT"},
                       "schedule_relationship": "BIGINT"}]},
               "vehicle": {
                   "trip": {"tripid": "VARCHAR", "routeid": "VARCHAR", "startdate": "VARCHAR"},
                   "vehicle": {"id": "VARCHAR", "label": "VARCHAR"},
                   "position": {"latitude": "DOUBLE", "longitude": "DOUBLE", "speed": "DOUBLE"},
                   "currentstopsequence": "BIGINT", "stopid": "VARCHAR",
                   "currentstatus": "VARCHAR", "timestamp": "BIGINT",
                   "congestion_level": "VARCHAR"}}]}') END AS snapshot
FROM lowered
