SELECT queue, queue_ord, hwm_local FROM ($probe_ranges)
