"""Jobs: each module holds DataFrame transformations, runners over a folder of
input tables, and DuckDB SQL that states each result for the tests."""
