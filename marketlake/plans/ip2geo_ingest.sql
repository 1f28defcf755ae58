SELECT ip_start, ip_end, country_abbr, country FROM ip_range
