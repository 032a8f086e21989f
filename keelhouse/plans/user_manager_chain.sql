-- Each user's reporting chain followed to its top through the latest user records.
WITH RECURSIVE u AS (
    SELECT Id, ManagerId FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, landed_at DESC) AS rn FROM user_extracts
    ) WHERE rn = 1
), walk(USER_ID, cur, depth, path, fin) AS (
    SELECT Id, Id, 0, [Id], NULL::VARCHAR FROM u
    UNION ALL
    SELECT w.USER_ID,
           CASE WHEN nxt.end_kind IS NULL THEN nxt.m ELSE w.cur END,
           CASE WHEN nxt.end_kind IS NULL THEN w.depth + 1 ELSE w.depth END,
           CASE WHEN nxt.end_kind IS NULL THEN list_append(w.path, nxt.m) ELSE w.path END,
           nxt.end_kind
    FROM walk w
    JOIN LATERAL (
        SELECT u1.ManagerId AS m,
               CASE WHEN u1.ManagerId IS NULL OR u1.ManagerId = '' THEN 'root'
                    WHEN NOT EXISTS (SELECT 1 FROM u u2 WHERE u2.Id = u1.ManagerId) THEN 'dangling'
                    WHEN list_contains(w.path, u1.ManagerId) THEN 'cycle' END AS end_kind
        FROM u u1 WHERE u1.Id = w.cur
    ) nxt ON true
    WHERE w.fin IS NULL
)
SELECT USER_ID, cur AS TOP_ID, depth AS DEPTH, fin AS CHAIN_END FROM walk WHERE fin IS NOT NULL
