SELECT log, host, ipnumber, path, "user", date_time, device_id FROM @requests
