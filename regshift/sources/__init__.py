"""Readers and writers: Parquet snapshots, allow-list text files, JDBC,
';'-separated text and the target table store."""
