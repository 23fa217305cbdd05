"""Reading inputs with declared schemas, sheets, workbooks and delimited text; writing results."""
