"""Reading the ERP topic and stored tables; writing sinks."""
