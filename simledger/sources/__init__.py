"""Table readers and writers."""

from simledger.sources.tables import SEQ, load_snapshot, publish, read_stream, read_table, with_file_order, write_parquet

__all__ = ["SEQ", "load_snapshot", "publish", "read_stream", "read_table", "with_file_order", "write_parquet"]
