"""Run individual load steps on a dataset to trace how a metric was computed or how a row was handled."""
