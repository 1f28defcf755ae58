SELECT file_name, line, host, "user", date_time, method, path, protocol, status, bytes,
       referer, agent
FROM @requests
