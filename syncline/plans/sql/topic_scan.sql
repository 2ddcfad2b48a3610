SELECT DISTINCT * FROM logs WHERE topic IN ('simple_topic', 'first_topic', 'get_topic', 'save_topic')
