SELECT CAST(date_time AS DATE) AS day,
       CASE WHEN status IS NULL THEN '-' ELSE substr(CAST(status AS VARCHAR), 1, 1) || 'xx' END
         AS status_class,
       CAST(count(*) AS BIGINT) AS requests
FROM @requests GROUP BY 1, 2
