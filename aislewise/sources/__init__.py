"""Reading and writing: table schemas, file formats, the database and the commit journal."""
