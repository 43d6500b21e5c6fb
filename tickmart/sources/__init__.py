"""Sources and sinks: input tables, wide vendor downloads, file export, JDBC mirror."""
