"""Writers: file tables with restart-safe commits, JDBC databases and any Spark connector."""
