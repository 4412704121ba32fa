regexp_replace(agent, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')
