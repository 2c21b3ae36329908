"""Statements of the JDBC result-table writer (no database is contacted)."""

from tillstream.sources import jdbc


def test_tables_have_keys_and_write_time_defaults():
    ddl = "\n".join(jdbc.CREATE_TABLES_SQL)
    assert "product_id TEXT UNIQUE" in ddl and "store_id TEXT UNIQUE" in ddl
    assert ddl.count("DEFAULT NOW()") == 4
    assert "PRIMARY KEY (pipeline_id, table_name, batch_id)" in ddl
