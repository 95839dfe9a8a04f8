"""Reading and writing: table schemas, delimited files, partitioned tables and saved artefacts."""
