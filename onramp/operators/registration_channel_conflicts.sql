-- Users whose registrations disagree on the channel.
SELECT initiator_id, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT channel) FILTER (WHERE channel IS NOT NULL)), []) AS channels,
       bool_or(channel IS NULL) AS has_null_channel
FROM user_registration WHERE initiator_id IS NOT NULL
GROUP BY initiator_id
HAVING count(DISTINCT channel) + max(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) > 1
