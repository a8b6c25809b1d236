"""Writers: document collections, CSV files, keyed tables and JDBC tables."""
