-- One row per sale id.
SELECT DISTINCT * FROM sale_events
