WITH {{checked_lines}}
SELECT object_key, member_no, line_no, feed, coalesce(reason, 'same_member') AS reason, line
FROM checked_lines
WHERE is_rejected
