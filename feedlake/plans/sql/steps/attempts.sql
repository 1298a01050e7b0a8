SELECT DISTINCT * FROM request_log
