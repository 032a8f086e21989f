-- The text history with typed columns; texts for missing values are null, unreadable ones are null and counted.
WITH given AS (
    SELECT *,
           CASE WHEN FEE_AMOUNT NOT IN ('', 'nan', 'NaT', 'None') THEN FEE_AMOUNT END AS v_FEE_AMOUNT,
           CASE WHEN SALARY_LOW NOT IN ('', 'nan', 'NaT', 'None') THEN SALARY_LOW END AS v_SALARY_LOW,
           CASE WHEN FTE NOT IN ('', 'nan', 'NaT', 'None') THEN FTE END AS v_FTE,
           CASE WHEN IS_DELETED NOT IN ('', 'nan', 'NaT', 'None') THEN IS_DELETED END AS v_IS_DELETED,
           CASE WHEN INTAKE_COMPLETED NOT IN ('', 'nan', 'NaT', 'None') THEN INTAKE_COMPLETED END AS v_INTAKE_COMPLETED,
           CASE WHEN OPEN_DATE NOT IN ('', 'nan', 'NaT', 'None') THEN OPEN_DATE END AS v_OPEN_DATE,
           CASE WHEN CLOSED_DATE NOT IN ('', 'nan', 'NaT', 'None') THEN CLOSED_DATE END AS v_CLOSED_DATE,
           CASE WHEN CREATED_DATE_TS NOT IN ('', 'nan', 'NaT', 'None') THEN CREATED_DATE_TS END AS v_CREATED_DATE_TS,
           CASE WHEN EFFECTIVE_DATE NOT IN ('', 'nan', 'NaT', 'None') THEN EFFECTIVE_DATE END AS v_EFFECTIVE_DATE,
           CASE WHEN END_DATE NOT IN ('', 'nan', 'NaT', 'None') THEN END_DATE END AS v_END_DATE
    FROM text_job_versions
), typed AS (
    SELECT * EXCLUDE (FEE_AMOUNT, SALARY_LOW, FTE, IS_DELETED, INTAKE_COMPLETED, OPEN_DATE, CLOSED_DATE, CREATED_DATE_TS, EFFECTIVE_DATE, END_DATE),
           CASE WHEN regexp_full_match(v_FEE_AMOUNT, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v_FEE_AMOUNT AS DOUBLE) END AS FEE_AMOUNT,
           CASE WHEN regexp_full_match(v_SALARY_LOW, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v_SALARY_LOW AS DOUBLE) END AS SALARY_LOW,
           CASE WHEN regexp_full_match(v_FTE, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v_FTE AS DOUBLE) END AS FTE,
           CASE WHEN v_IS_DELETED IN ('True', '1') THEN true WHEN v_IS_DELETED IN ('False', '0') THEN false END AS IS_DELETED,
           CASE WHEN v_INTAKE_COMPLETED IN ('True', '1') THEN true WHEN v_INTAKE_COMPLETED IN ('False', '0') THEN false END AS INTAKE_COMPLETED,
           coalesce(CASE WHEN regexp_full_match(v_OPEN_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v_OPEN_DATE, '%Y-%m-%d')::DATE END,
                 CASE WHEN regexp_full_match(v_OPEN_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(v_OPEN_DATE, '%m/%d/%Y')::DATE END,
                 CASE WHEN regexp_full_match(v_OPEN_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime(v_OPEN_DATE, '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS OPEN_DATE,
           coalesce(CASE WHEN regexp_full_match(v_CLOSED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v_CLOSED_DATE, '%Y-%m-%d')::DATE END,
                 CASE WHEN regexp_full_match(v_CLOSED_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(v_CLOSED_DATE, '%m/%d/%Y')::DATE END,
                 CASE WHEN regexp_full_match(v_CLOSED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime(v_CLOSED_DATE, '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS CLOSED_DATE,
           CASE WHEN regexp_full_match(v_CREATED_DATE_TS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(v_CREATED_DATE_TS AS TIMESTAMP) END AS CREATED_DATE_TS,
           coalesce(CASE WHEN regexp_full_match(v_EFFECTIVE_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v_EFFECTIVE_DATE, '%Y-%m-%d')::DATE END,
                 CASE WHEN regexp_full_match(v_EFFECTIVE_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(v_EFFECTIVE_DATE, '%m/%d/%Y')::DATE END,
                 CASE WHEN regexp_full_match(v_EFFECTIVE_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime(v_EFFECTIVE_DATE, '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS EFFECTIVE_DATE,
           coalesce(CASE WHEN regexp_full_match(v_END_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v_END_DATE, '%Y-%m-%d')::DATE END,
                 CASE WHEN regexp_full_match(v_END_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(v_END_DATE, '%m/%d/%Y')::DATE END,
                 CASE WHEN regexp_full_match(v_END_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime(v_END_DATE, '%Y-%m-%d %H:%M:%S.%g')::DATE END) AS END_DATE
    FROM given
)
SELECT JOB_ID, NAME, JOB_NUMBER, STATUS, COMPANY_NAME, FEE_AMOUNT, SALARY_LOW, FTE, IS_DELETED, INTAKE_COMPLETED, OPEN_DATE, CLOSED_DATE, CREATED_DATE_TS, EFFECTIVE_DATE, END_DATE,
       CASE WHEN v_FEE_AMOUNT IS NOT NULL AND FEE_AMOUNT IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_SALARY_LOW IS NOT NULL AND SALARY_LOW IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_FTE IS NOT NULL AND FTE IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_IS_DELETED IS NOT NULL AND IS_DELETED IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_INTAKE_COMPLETED IS NOT NULL AND INTAKE_COMPLETED IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_OPEN_DATE IS NOT NULL AND OPEN_DATE IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_CLOSED_DATE IS NOT NULL AND CLOSED_DATE IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_CREATED_DATE_TS IS NOT NULL AND CREATED_DATE_TS IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_EFFECTIVE_DATE IS NOT NULL AND EFFECTIVE_DATE IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v_END_DATE IS NOT NULL AND END_DATE IS NULL THEN 1 ELSE 0 END AS BAD_VALUES
FROM typed
