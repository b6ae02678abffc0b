WITH cells AS (
    FROM (SELECT 'imaging_studies' AS table_name, COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM imaging_studies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    FROM (SELECT 'patients' AS table_name, COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    FROM (SELECT 'imaging_reports' AS table_name, COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM imaging_reports)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    FROM (SELECT 'imaging_orders' AS table_name, COLUMNS(* EXCLUDE (order_datetime))::VARCHAR FROM imaging_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    FROM (SELECT 'physicians' AS table_name, COLUMNS(*)::VARCHAR FROM physicians)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    FROM (SELECT 'locations' AS table_name, COLUMNS(*)::VARCHAR FROM locations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), checks AS (
    SELECT table_name, column_name, 'not_null' AS check_name, count(*) AS rows_checked,
        count(*) - count(cell) AS violations
    FROM cells
    GROUP BY 1, 2
    UNION ALL
    SELECT table_name, column_name, 'unique', count(*), count(*) - count(DISTINCT cell)
    FROM cells
    WHERE table_name || '.' || column_name IN (
        'imaging_studies.study_id', 'patients.patient_id', 'imaging_reports.report_id',
        'imaging_orders.order_id', 'physicians.physician_id', 'locations.location_id'
    )
    GROUP BY 1, 2
    UNION ALL
    SELECT table_name, column_name, 'date', count(*), count(cell) - count(day)
    FROM cells
    LEFT JOIN readable_dates ON text = cell
    WHERE column_name IN ('study_date', 'dob')
    GROUP BY 1, 2
)
SELECT *, violations = 0 AS passed FROM checks
