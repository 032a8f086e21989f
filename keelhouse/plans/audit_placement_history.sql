-- Validity faults of stored placement history.
WITH counted AS (
    SELECT *, count(*) AS n FROM placement_versions GROUP BY ALL
), d AS (
    SELECT DISTINCT * FROM placement_versions
), opens AS (
    SELECT PLACEMENT_ID, count(*) AS k FROM d WHERE END_DATE = DATE '9999-12-31' GROUP BY PLACEMENT_ID
), ordered AS (
    SELECT PLACEMENT_ID, EFFECTIVE_DATE, END_DATE,
           lag(END_DATE) OVER (PARTITION BY PLACEMENT_ID ORDER BY EFFECTIVE_DATE, END_DATE) AS prev_end
    FROM d WHERE END_DATE >= EFFECTIVE_DATE
)
SELECT DISTINCT * FROM (
    SELECT PLACEMENT_ID, 'duplicate' AS FAULT, EFFECTIVE_DATE, END_DATE FROM counted WHERE n > 1
    UNION ALL
    SELECT PLACEMENT_ID, 'inverted', EFFECTIVE_DATE, END_DATE FROM d WHERE END_DATE < EFFECTIVE_DATE
    UNION ALL
    SELECT d.PLACEMENT_ID, 'multiple_open', EFFECTIVE_DATE, END_DATE FROM d JOIN opens USING (PLACEMENT_ID)
    WHERE END_DATE = DATE '9999-12-31' AND opens.k > 1
    UNION ALL
    SELECT PLACEMENT_ID, 'overlap', EFFECTIVE_DATE, END_DATE FROM ordered WHERE prev_end IS NOT NULL AND EFFECTIVE_DATE <= prev_end
    UNION ALL
    SELECT PLACEMENT_ID, 'gap', EFFECTIVE_DATE, END_DATE FROM ordered WHERE prev_end IS NOT NULL AND EFFECTIVE_DATE > prev_end + 1
)
