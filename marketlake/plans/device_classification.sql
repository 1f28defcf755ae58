SELECT agent,
       CASE WHEN contains(agent, 'iPad') THEN false
            WHEN contains(agent, 'iPod') THEN true
            WHEN contains(agent, 'iPhone') THEN true
            WHEN regexp_matches(agent, 'Android.*Mobile') THEN true
            ELSE false END AS is_mobile,
       CASE WHEN contains(agent, 'iPad') OR contains(agent, 'iPod') OR contains(agent, 'iPhone') THEN 'Apple'
            WHEN contains(agent, 'Android') THEN 'Generic'
            WHEN contains(agent, 'Macintosh') THEN 'Apple' END AS brand,
       CASE WHEN contains(agent, 'iPad') THEN 'iPad'
            WHEN contains(agent, 'iPod') THEN 'iPod'
            WHEN contains(agent, 'iPhone') THEN 'iPhone'
            WHEN regexp_matches(agent, 'Android.*Mobile') THEN 'Smartphone'
            WHEN contains(agent, 'Android') THEN 'Tablet'
            WHEN contains(agent, 'Macintosh') THEN 'Mac' END AS model,
       device_id, requests
FROM (SELECT agent_text AS agent, min(device_id) AS device_id, CAST(count(*) AS BIGINT) AS requests
      FROM @requests GROUP BY agent_text) a
