-- The published labels of the 25 report columns, in order.
SELECT * FROM agent_hourly_kpi AS report(
    "time", "cName", "cReportGroup", "Recibidas", "Respondidas", "Abandonadas", "Abandonadas 5s",
    "TMO s tHablado/int ", "% Hold", "TME Respondida", "TME Abandonada", "Tiempo Disponible H",
    "Tiempo Hablado  H", "Tiempo Recarga  H", "Tiempo ACW  H", "Tiempo No Disponible  H", "Tiempo Total LoggedIn",
    "Hora ACD", "% Disponible", "% Hablado", "% Recarga", "Int. Salientes manuales",
    "Tiempo en int. salientes manuales (H)", "TMO s Int. Salientes manuales", "fechaCarga"
)
