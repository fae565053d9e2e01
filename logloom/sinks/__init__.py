"""Writers and table maintenance: files, catalog tables, keyed targets and JDBC."""
