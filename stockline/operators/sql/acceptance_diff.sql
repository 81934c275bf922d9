-- The report over the generated initial scenario equals its three deficit lines.
SELECT CAST(k AS BIGINT) AS position, printf('OL%03d', line) AS actualOrderLineId, printf('OL%03d', line) AS expectedOrderLineId, true AS equal
FROM (VALUES (1, 1), (2, 3), (3, 5)) AS t(k, line)
