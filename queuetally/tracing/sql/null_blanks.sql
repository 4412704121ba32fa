SELECT agent, count(*) AS n_rows, if(has_agent, agent, NULL) AS cleaned FROM ($source_rows) GROUP BY ALL
