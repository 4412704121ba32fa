SELECT *, hour_local::DATE AS date_local FROM agent_hourly_kpi
