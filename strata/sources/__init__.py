"""Sources and sinks: input tables, the snapshot lake, serving tables,
relational sources, CSV archives and the upload store."""
