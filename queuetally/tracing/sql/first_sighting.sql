SELECT queue, agent FROM ($first_agent_sightings) WHERE triggers_backfill
